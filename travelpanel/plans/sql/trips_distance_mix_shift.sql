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
long AS (
    SELECT county_fips, month, year, trips, b.band, CASE b.band WHEN 'trips_1' THEN trips_1 WHEN 'trips_1_3' THEN trips_1_3 WHEN 'trips_3_5' THEN trips_3_5 WHEN 'trips_5_10' THEN trips_5_10 WHEN 'trips_10_25' THEN trips_10_25 WHEN 'trips_25_50' THEN trips_25_50 WHEN 'trips_50_100' THEN trips_50_100 WHEN 'trips_100_250' THEN trips_100_250 WHEN 'trips_250_500' THEN trips_250_500 WHEN 'trips_500' THEN trips_500 END AS value
    FROM clean, (VALUES ('trips_1'), ('trips_1_3'), ('trips_3_5'), ('trips_5_10'), ('trips_10_25'), ('trips_25_50'), ('trips_50_100'), ('trips_100_250'), ('trips_250_500'), ('trips_500')) b(band)
    WHERE year IN (2019, 2022)
), kept AS (
    SELECT * FROM long WHERE value IS NOT NULL AND trips IS NOT NULL
), paired AS (
    SELECT county_fips, band, month,
           max(value) FILTER (WHERE year = 2019) AS bv, max(trips) FILTER (WHERE year = 2019) AS bt,
           max(value) FILTER (WHERE year = 2022) AS lv, max(trips) FILTER (WHERE year = 2022) AS lt
    FROM kept GROUP BY county_fips, band, month
), shares AS (
    SELECT county_fips, band,
           CASE WHEN sum(bt) <> 0 THEN sum(bv) / sum(bt) END AS base_share,
           CASE WHEN sum(lt) <> 0 THEN sum(lv) / sum(lt) END AS later_share,
           CAST(count(*) AS INTEGER) AS months
    FROM paired WHERE bv IS NOT NULL AND lv IS NOT NULL GROUP BY county_fips, band
)
SELECT *, later_share - base_share AS change FROM shares
