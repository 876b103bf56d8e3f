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
ruca AS (
    SELECT format('{:05d}', FIPS_code) AS county_fips,
           CASE WHEN _2013_code <= 4 THEN 'Metro' WHEN _2013_code > 4 THEN 'Not Metro' END AS ruca
    FROM urban_rural_codes
)
SELECT left(c.date, 10) AS date, u.ruca,
       CASE WHEN sum(c.trips) <> 0
            THEN sum(c.trips_50_100 + c.trips_100_250 + c.trips_250_500 + c.trips_500) / sum(c.trips) END AS share,
       count(*) AS counties
FROM clean c LEFT JOIN ruca u ON u.county_fips = c.county_fips
WHERE c.trips IS NOT NULL AND c.trips_50_100 IS NOT NULL AND c.trips_100_250 IS NOT NULL
  AND c.trips_250_500 IS NOT NULL AND c.trips_500 IS NOT NULL
GROUP BY 1, 2
