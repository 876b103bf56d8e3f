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
)
SELECT left(date, 10) AS date,
       CASE WHEN sum(pop_stay_at_home) + sum(pop_not_stay_at_home) <> 0
            THEN sum(pop_stay_at_home) / (sum(pop_stay_at_home) + sum(pop_not_stay_at_home)) END AS share,
       count(*) AS counties
FROM clean
WHERE pop_stay_at_home IS NOT NULL AND pop_not_stay_at_home IS NOT NULL
GROUP BY 1
