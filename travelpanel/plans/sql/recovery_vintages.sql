WITH valid AS (
    SELECT county_fips, date, published_at, row_id,
           CAST(regexp_replace(trips, '^\s+|\s+$', '', 'g') AS DOUBLE) AS trips
    FROM trip_records
    WHERE level = 'County'
      AND coalesce(regexp_full_match(regexp_replace(COLUMNS('^(pop_stay_at_home|pop_not_stay_at_home|trips|trips_.*)$'), '^\s+|\s+$', '', 'g'),
                                     '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)'), true)
), vintages AS (
    SELECT unnest(generate_series(min(date_trunc('month', published_at)), max(date_trunc('month', published_at)) + INTERVAL 1 MONTH, INTERVAL 1 MONTH)) AS vintage
    FROM trip_records
), landed AS (
    SELECT vintage, county_fips, date, trips
    FROM vintages JOIN valid ON published_at < vintage
    QUALIFY row_number() OVER (PARTITION BY vintage, county_fips, date ORDER BY published_at DESC, row_id DESC) = 1
), base AS (
    SELECT *, max(CASE WHEN left(date, 4) = '2019' THEN trips END) OVER (PARTITION BY vintage, county_fips, substr(date, 6, 2)) AS baseline
    FROM landed
), figures AS (
    SELECT strftime(vintage, '%Y-%m-%d') AS vintage, left(date, 10) AS date,
           CASE WHEN sum(baseline) <> 0 THEN sum(trips) / sum(baseline) END AS recovery, count(*) AS counties
    FROM base WHERE trips IS NOT NULL AND baseline IS NOT NULL GROUP BY ALL
)
SELECT *, recovery - first_value(recovery) OVER (PARTITION BY date ORDER BY vintage) AS revision FROM figures
