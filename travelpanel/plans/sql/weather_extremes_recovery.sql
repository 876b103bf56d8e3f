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
anomaly AS (
WITH a_lines AS (
    SELECT DISTINCT file_name, line FROM climate_lines
    WHERE contains(file_name, 'tmpccy-') AND NOT contains(file_name, 'norm')
), parsed AS (
    SELECT CASE WHEN regexp_replace(line, '^\s+|\s+$', '', 'g') = '' THEN []
                ELSE regexp_split_to_array(regexp_replace(line, '^\s+|\s+$', '', 'g'), '\s+') END AS f FROM a_lines
), valid AS (
    SELECT f FROM parsed
    WHERE len(f) = 13 AND regexp_full_match(f[1], '[0-9]{11}')
      AND len(list_filter(f[2:13], lambda x: NOT regexp_full_match(x, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)'))) = 0
), monthly AS (
    SELECT CASE WHEN length(left(f[1], length(f[1]) - 6)) < 5 THEN lpad(left(f[1], length(f[1]) - 6), 5, '0')
                ELSE left(f[1], length(f[1]) - 6) END AS fips, CAST(right(f[1], 4) AS INTEGER) AS year,
           lpad(CAST(m AS VARCHAR), 2, '0') AS month, CAST(f[m + 1] AS DOUBLE) AS tmpc
    FROM valid, range(1, 13) t(m)
), kept AS (
    SELECT *, avg(CASE WHEN year BETWEEN 1991 AND 2020 THEN tmpc END) OVER (PARTITION BY fips, month) AS normal
    FROM monthly WHERE tmpc NOT IN (-9.99, -99.9, -9999.0)
)
SELECT CAST(year AS VARCHAR) || '-' || month || '-01' AS date, fips, tmpc, normal, tmpc - normal AS anomaly
FROM kept WHERE year >= 2019
), classes AS (
    SELECT date, fips,
           CASE WHEN anomaly >= 5.0 THEN 'warm' WHEN anomaly <= -5.0 THEN 'cold'
                WHEN anomaly IS NOT NULL THEN 'normal' END AS weather
    FROM anomaly
)
SELECT r.date, c.weather,
       CASE WHEN sum(r.baseline) <> 0 THEN sum(r.trips) / sum(r.baseline) END AS recovery,
       count(*) AS counties
FROM ratios r LEFT JOIN classes c ON c.fips = r.county_fips AND c.date = r.date
WHERE r.trips IS NOT NULL AND r.baseline IS NOT NULL
GROUP BY r.date, c.weather
