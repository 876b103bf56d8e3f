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
span AS (
    SELECT county_fips, min(CAST(left(date, 10) AS DATE)) AS first_m, max(CAST(left(date, 10) AS DATE)) AS last_m
    FROM clean GROUP BY county_fips
), months AS (
    SELECT county_fips, strftime(CAST(unnest(generate_series(first_m, last_m, INTERVAL 1 MONTH)) AS DATE), '%Y-%m-%d') AS date
    FROM span
), filled AS (
    SELECT m.county_fips, m.date, c.trips,
           CAST(left(m.date, 4) AS INTEGER) * 12 + CAST(substr(m.date, 6, 2) AS INTEGER) - 1 AS mi
    FROM months m LEFT JOIN clean c
      ON c.county_fips IS NOT DISTINCT FROM m.county_fips AND left(c.date, 10) = m.date
), around AS (
    SELECT *,
           last_value(CASE WHEN trips IS NOT NULL THEN mi END IGNORE NULLS) OVER before AS ai,
           last_value(trips IGNORE NULLS) OVER before AS av,
           first_value(CASE WHEN trips IS NOT NULL THEN mi END IGNORE NULLS) OVER after AS bi,
           first_value(trips IGNORE NULLS) OVER after AS bv
    FROM filled
    WINDOW before AS (PARTITION BY county_fips ORDER BY mi ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
           after AS (PARTITION BY county_fips ORDER BY mi ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
)
SELECT county_fips, date,
       CASE WHEN trips IS NOT NULL THEN trips
            WHEN ai IS NOT NULL AND bi IS NOT NULL THEN av + (bv - av) * (mi - ai) / (bi - ai) END AS trips,
       trips IS NULL AS imputed
FROM around
