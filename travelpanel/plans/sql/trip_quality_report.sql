SELECT 'pop_stay_at_home' AS measure,
       count(*) FILTER (WHERE pop_stay_at_home IS NULL) AS nulls,
       count(*) FILTER (WHERE regexp_replace(pop_stay_at_home, '^\s+|\s+$', '', 'g') = '') AS empty,
       count(*) FILTER (WHERE regexp_replace(pop_stay_at_home, '^\s+|\s+$', '', 'g') <> '' AND regexp_replace(pop_stay_at_home, '^\s+|\s+$', '', 'g') <> pop_stay_at_home) AS padded,
       count(*) FILTER (WHERE pop_stay_at_home IS NOT NULL AND NOT regexp_full_match(regexp_replace(pop_stay_at_home, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')) AS invalid
FROM trip_records WHERE level = 'County'
UNION ALL
SELECT 'pop_not_stay_at_home' AS measure,
       count(*) FILTER (WHERE pop_not_stay_at_home IS NULL) AS nulls,
       count(*) FILTER (WHERE regexp_replace(pop_not_stay_at_home, '^\s+|\s+$', '', 'g') = '') AS empty,
       count(*) FILTER (WHERE regexp_replace(pop_not_stay_at_home, '^\s+|\s+$', '', 'g') <> '' AND regexp_replace(pop_not_stay_at_home, '^\s+|\s+$', '', 'g') <> pop_not_stay_at_home) AS padded,
       count(*) FILTER (WHERE pop_not_stay_at_home IS NOT NULL AND NOT regexp_full_match(regexp_replace(pop_not_stay_at_home, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')) AS invalid
FROM trip_records WHERE level = 'County'
UNION ALL
SELECT 'trips' AS measure,
       count(*) FILTER (WHERE trips IS NULL) AS nulls,
       count(*) FILTER (WHERE regexp_replace(trips, '^\s+|\s+$', '', 'g') = '') AS empty,
       count(*) FILTER (WHERE regexp_replace(trips, '^\s+|\s+$', '', 'g') <> '' AND regexp_replace(trips, '^\s+|\s+$', '', 'g') <> trips) AS padded,
       count(*) FILTER (WHERE trips IS NOT NULL AND NOT regexp_full_match(regexp_replace(trips, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')) AS invalid
FROM trip_records WHERE level = 'County'
UNION ALL
SELECT 'trips_1' AS measure,
       count(*) FILTER (WHERE trips_1 IS NULL) AS nulls,
       count(*) FILTER (WHERE regexp_replace(trips_1, '^\s+|\s+$', '', 'g') = '') AS empty,
       count(*) FILTER (WHERE regexp_replace(trips_1, '^\s+|\s+$', '', 'g') <> '' AND regexp_replace(trips_1, '^\s+|\s+$', '', 'g') <> trips_1) AS padded,
       count(*) FILTER (WHERE trips_1 IS NOT NULL AND NOT regexp_full_match(regexp_replace(trips_1, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')) AS invalid
FROM trip_records WHERE level = 'County'
UNION ALL
SELECT 'trips_1_3' AS measure,
       count(*) FILTER (WHERE trips_1_3 IS NULL) AS nulls,
       count(*) FILTER (WHERE regexp_replace(trips_1_3, '^\s+|\s+$', '', 'g') = '') AS empty,
       count(*) FILTER (WHERE regexp_replace(trips_1_3, '^\s+|\s+$', '', 'g') <> '' AND regexp_replace(trips_1_3, '^\s+|\s+$', '', 'g') <> trips_1_3) AS padded,
       count(*) FILTER (WHERE trips_1_3 IS NOT NULL AND NOT regexp_full_match(regexp_replace(trips_1_3, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')) AS invalid
FROM trip_records WHERE level = 'County'
UNION ALL
SELECT 'trips_3_5' AS measure,
       count(*) FILTER (WHERE trips_3_5 IS NULL) AS nulls,
       count(*) FILTER (WHERE regexp_replace(trips_3_5, '^\s+|\s+$', '', 'g') = '') AS empty,
       count(*) FILTER (WHERE regexp_replace(trips_3_5, '^\s+|\s+$', '', 'g') <> '' AND regexp_replace(trips_3_5, '^\s+|\s+$', '', 'g') <> trips_3_5) AS padded,
       count(*) FILTER (WHERE trips_3_5 IS NOT NULL AND NOT regexp_full_match(regexp_replace(trips_3_5, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')) AS invalid
FROM trip_records WHERE level = 'County'
UNION ALL
SELECT 'trips_5_10' AS measure,
       count(*) FILTER (WHERE trips_5_10 IS NULL) AS nulls,
       count(*) FILTER (WHERE regexp_replace(trips_5_10, '^\s+|\s+$', '', 'g') = '') AS empty,
       count(*) FILTER (WHERE regexp_replace(trips_5_10, '^\s+|\s+$', '', 'g') <> '' AND regexp_replace(trips_5_10, '^\s+|\s+$', '', 'g') <> trips_5_10) AS padded,
       count(*) FILTER (WHERE trips_5_10 IS NOT NULL AND NOT regexp_full_match(regexp_replace(trips_5_10, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')) AS invalid
FROM trip_records WHERE level = 'County'
UNION ALL
SELECT 'trips_10_25' AS measure,
       count(*) FILTER (WHERE trips_10_25 IS NULL) AS nulls,
       count(*) FILTER (WHERE regexp_replace(trips_10_25, '^\s+|\s+$', '', 'g') = '') AS empty,
       count(*) FILTER (WHERE regexp_replace(trips_10_25, '^\s+|\s+$', '', 'g') <> '' AND regexp_replace(trips_10_25, '^\s+|\s+$', '', 'g') <> trips_10_25) AS padded,
       count(*) FILTER (WHERE trips_10_25 IS NOT NULL AND NOT regexp_full_match(regexp_replace(trips_10_25, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')) AS invalid
FROM trip_records WHERE level = 'County'
UNION ALL
SELECT 'trips_25_50' AS measure,
       count(*) FILTER (WHERE trips_25_50 IS NULL) AS nulls,
       count(*) FILTER (WHERE regexp_replace(trips_25_50, '^\s+|\s+$', '', 'g') = '') AS empty,
       count(*) FILTER (WHERE regexp_replace(trips_25_50, '^\s+|\s+$', '', 'g') <> '' AND regexp_replace(trips_25_50, '^\s+|\s+$', '', 'g') <> trips_25_50) AS padded,
       count(*) FILTER (WHERE trips_25_50 IS NOT NULL AND NOT regexp_full_match(regexp_replace(trips_25_50, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')) AS invalid
FROM trip_records WHERE level = 'County'
UNION ALL
SELECT 'trips_50_100' AS measure,
       count(*) FILTER (WHERE trips_50_100 IS NULL) AS nulls,
       count(*) FILTER (WHERE regexp_replace(trips_50_100, '^\s+|\s+$', '', 'g') = '') AS empty,
       count(*) FILTER (WHERE regexp_replace(trips_50_100, '^\s+|\s+$', '', 'g') <> '' AND regexp_replace(trips_50_100, '^\s+|\s+$', '', 'g') <> trips_50_100) AS padded,
       count(*) FILTER (WHERE trips_50_100 IS NOT NULL AND NOT regexp_full_match(regexp_replace(trips_50_100, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')) AS invalid
FROM trip_records WHERE level = 'County'
UNION ALL
SELECT 'trips_100_250' AS measure,
       count(*) FILTER (WHERE trips_100_250 IS NULL) AS nulls,
       count(*) FILTER (WHERE regexp_replace(trips_100_250, '^\s+|\s+$', '', 'g') = '') AS empty,
       count(*) FILTER (WHERE regexp_replace(trips_100_250, '^\s+|\s+$', '', 'g') <> '' AND regexp_replace(trips_100_250, '^\s+|\s+$', '', 'g') <> trips_100_250) AS padded,
       count(*) FILTER (WHERE trips_100_250 IS NOT NULL AND NOT regexp_full_match(regexp_replace(trips_100_250, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')) AS invalid
FROM trip_records WHERE level = 'County'
UNION ALL
SELECT 'trips_250_500' AS measure,
       count(*) FILTER (WHERE trips_250_500 IS NULL) AS nulls,
       count(*) FILTER (WHERE regexp_replace(trips_250_500, '^\s+|\s+$', '', 'g') = '') AS empty,
       count(*) FILTER (WHERE regexp_replace(trips_250_500, '^\s+|\s+$', '', 'g') <> '' AND regexp_replace(trips_250_500, '^\s+|\s+$', '', 'g') <> trips_250_500) AS padded,
       count(*) FILTER (WHERE trips_250_500 IS NOT NULL AND NOT regexp_full_match(regexp_replace(trips_250_500, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')) AS invalid
FROM trip_records WHERE level = 'County'
UNION ALL
SELECT 'trips_500' AS measure,
       count(*) FILTER (WHERE trips_500 IS NULL) AS nulls,
       count(*) FILTER (WHERE regexp_replace(trips_500, '^\s+|\s+$', '', 'g') = '') AS empty,
       count(*) FILTER (WHERE regexp_replace(trips_500, '^\s+|\s+$', '', 'g') <> '' AND regexp_replace(trips_500, '^\s+|\s+$', '', 'g') <> trips_500) AS padded,
       count(*) FILTER (WHERE trips_500 IS NOT NULL AND NOT regexp_full_match(regexp_replace(trips_500, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')) AS invalid
FROM trip_records WHERE level = 'County'
