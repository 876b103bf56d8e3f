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
idx AS (
    SELECT *, CAST(left(date, 4) AS INTEGER) * 12 + CAST(substr(date, 6, 2) AS INTEGER) - 1 AS mi FROM clean
), prev AS (
    SELECT c.*, (SELECT max(o.trips) FROM idx o
                 WHERE o.county_fips IS NOT DISTINCT FROM c.county_fips AND o.mi = c.mi - 1) AS prev_trips
    FROM idx c
)
SELECT county_fips, left(date, 10) AS date, trips, prev_trips,
       trips - prev_trips AS change,
       CASE WHEN prev_trips <> 0 THEN trips / prev_trips END AS ratio
FROM prev
