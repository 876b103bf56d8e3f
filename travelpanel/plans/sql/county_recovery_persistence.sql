WITH landed AS (
    SELECT row_id, date, state_fips, state_code, county_fips, county,
           regexp_replace(COLUMNS('^(pop_stay_at_home|pop_not_stay_at_home|trips|trips_.*)$'), '^\s+|\s+$', '', 'g'),
           published_at
    FROM trip_records
    WHERE level = 'County'
      AND coalesce(regexp_full_match(regexp_replace(COLUMNS('^(pop_stay_at_home|pop_not_stay_at_home|trips|trips_.*)$'), '^\s+|\s+$', '', 'g'),
                                     '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)'), true)
    QUALIFY row_number() OVER (PARTITION BY county_fips, date ORDER BY published_at DESC) = 1
),
clean AS (
    SELECT date, state_code, county_fips, county,
           CAST(left(date, 4) AS DOUBLE) AS year,
           substr(date, 6, 2) AS month,
           CAST(COLUMNS('^(pop_stay_at_home|pop_not_stay_at_home|trips|trips_.*)$') AS DOUBLE)
    FROM landed
),
base AS (
    SELECT county_fips, left(date, 10) AS date, state_code, trips,
           max(CASE WHEN year = 2019 THEN trips END) OVER (PARTITION BY county_fips, month) AS baseline
    FROM clean
), ratios AS (
    SELECT *, CASE WHEN baseline <> 0 THEN trips / baseline END AS ratio FROM base
),
idx AS (
    SELECT county_fips, ratio, CAST(left(date, 4) AS INTEGER) * 12 + CAST(substr(date, 6, 2) AS INTEGER) - 1 AS mi
    FROM ratios WHERE ratio IS NOT NULL
), pairs AS (
    SELECT a.county_fips, a.ratio, b.ratio AS prev
    FROM idx a JOIN idx b ON b.county_fips IS NOT DISTINCT FROM a.county_fips AND b.mi = a.mi - 1
), agg AS (
    SELECT county_fips, count(*) AS pairs, corr(ratio, prev) AS r, var_pop(ratio) AS vx, var_pop(prev) AS vy
    FROM pairs GROUP BY county_fips
)
SELECT c.county_fips, coalesce(pairs, 0) AS pairs, CASE WHEN pairs >= 3 AND vx > 0 AND vy > 0 THEN r END AS persistence
FROM (SELECT DISTINCT county_fips FROM clean) c LEFT JOIN agg ON agg.county_fips IS NOT DISTINCT FROM c.county_fips
