WITH county AS (
    SELECT row_id, published_at, regexp_replace(trips, '^\s+|\s+$', '', 'g') AS trips
    FROM trip_records WHERE level = 'County'
), per_id AS (
    SELECT row_id, CAST(count(DISTINCT published_at) AS INTEGER) AS versions,
           min(published_at) AS first_published, max(published_at) AS last_published,
           first(trips ORDER BY published_at) AS first_trips, first(trips ORDER BY published_at DESC) AS last_trips
    FROM county GROUP BY row_id
)
SELECT *, CASE WHEN regexp_full_match(last_trips, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
                AND regexp_full_match(first_trips, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
               THEN CAST(last_trips AS DOUBLE) - CAST(first_trips AS DOUBLE) END AS change
FROM per_id WHERE versions >= 2
