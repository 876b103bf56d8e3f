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
sums AS (
    SELECT county_fips, left(date, 10) AS date, trips,
           trips_1 + trips_1_3 + trips_3_5 + trips_5_10 + trips_10_25 + trips_25_50 + trips_50_100
             + trips_100_250 + trips_250_500 + trips_500 AS band_sum
    FROM clean
    WHERE trips IS NOT NULL AND trips_1 IS NOT NULL AND trips_1_3 IS NOT NULL AND trips_3_5 IS NOT NULL
      AND trips_5_10 IS NOT NULL AND trips_10_25 IS NOT NULL AND trips_25_50 IS NOT NULL
      AND trips_50_100 IS NOT NULL AND trips_100_250 IS NOT NULL AND trips_250_500 IS NOT NULL
      AND trips_500 IS NOT NULL
)
SELECT county_fips, date, trips, band_sum, band_sum - trips AS difference FROM sums WHERE band_sum <> trips
