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
lagged AS (
    SELECT *,
           lag(pop_not_stay_at_home, 2) OVER w AS p_pop_not_stay_at_home,
           lag(trips, 2) OVER w AS p_trips,
           lag(trips_1, 2) OVER w AS p_trips_1,
           lag(trips_1_3, 2) OVER w AS p_trips_1_3,
           lag(trips_3_5, 2) OVER w AS p_trips_3_5,
           lag(trips_5_10, 2) OVER w AS p_trips_5_10,
           lag(trips_10_25, 2) OVER w AS p_trips_10_25,
           lag(trips_25_50, 2) OVER w AS p_trips_25_50,
           lag(trips_50_100, 2) OVER w AS p_trips_50_100
    FROM clean
    WINDOW w AS (PARTITION BY county_fips, month ORDER BY year)
)
SELECT county_fips, left(date, 10) AS date,
       pop_not_stay_at_home - p_pop_not_stay_at_home AS pop_not_stay_at_home_2yr_diff,
       trips - p_trips AS trips_2yr_diff,
       trips_1 - p_trips_1 AS trips_1_2yr_diff,
       trips_1_3 - p_trips_1_3 AS trips_1_3_2yr_diff,
       trips_3_5 - p_trips_3_5 AS trips_3_5_2yr_diff,
       trips_5_10 - p_trips_5_10 AS trips_5_10_2yr_diff,
       trips_10_25 - p_trips_10_25 AS trips_10_25_2yr_diff,
       trips_25_50 - p_trips_25_50 AS trips_25_50_2yr_diff,
       trips_50_100 - p_trips_50_100 AS trips_50_100_2yr_diff,
       CASE WHEN p_pop_not_stay_at_home <> 0 THEN pop_not_stay_at_home / p_pop_not_stay_at_home END AS pop_not_stay_at_home_2yr_diff_pct,
       CASE WHEN p_trips <> 0 THEN trips / p_trips END AS trips_2yr_diff_pct,
       CASE WHEN p_trips_1 <> 0 THEN trips_1 / p_trips_1 END AS trips_1_2yr_diff_pct,
       CASE WHEN p_trips_1_3 <> 0 THEN trips_1_3 / p_trips_1_3 END AS trips_1_3_2yr_diff_pct,
       CASE WHEN p_trips_3_5 <> 0 THEN trips_3_5 / p_trips_3_5 END AS trips_3_5_2yr_diff_pct,
       CASE WHEN p_trips_5_10 <> 0 THEN trips_5_10 / p_trips_5_10 END AS trips_5_10_2yr_diff_pct,
       CASE WHEN p_trips_10_25 <> 0 THEN trips_10_25 / p_trips_10_25 END AS trips_10_25_2yr_diff_pct,
       CASE WHEN p_trips_25_50 <> 0 THEN trips_25_50 / p_trips_25_50 END AS trips_25_50_2yr_diff_pct,
       CASE WHEN p_trips_50_100 <> 0 THEN trips_50_100 / p_trips_50_100 END AS trips_50_100_2yr_diff_pct
FROM lagged
