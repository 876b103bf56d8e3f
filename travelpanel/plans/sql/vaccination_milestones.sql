WITH placed_current AS (
    SELECT date, fips, published_at, series_complete_pop_pct FROM vaccination_records
    WHERE fips <> 'UNK'
    QUALIFY row_number() OVER (PARTITION BY date, fips ORDER BY published_at DESC, series_complete_pop_pct DESC NULLS LAST) = 1
), current_vax AS (SELECT * FROM placed_current)
SELECT fips,
       min(left(date, 10)) FILTER (WHERE TRY_CAST(series_complete_pop_pct AS DOUBLE) >= 50.0) AS first_date,
       CAST(datediff('day', CAST(min(left(date, 10)) AS DATE),
                     CAST(min(left(date, 10)) FILTER (WHERE TRY_CAST(series_complete_pop_pct AS DOUBLE) >= 50.0) AS DATE)) AS INTEGER) AS days
FROM current_vax WHERE fips <> 'UNK' GROUP BY fips
