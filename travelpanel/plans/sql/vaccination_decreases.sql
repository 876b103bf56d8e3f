WITH placed_current AS (
    SELECT date, fips, published_at, series_complete_yes FROM vaccination_records
    WHERE fips <> 'UNK'
    QUALIFY row_number() OVER (PARTITION BY date, fips ORDER BY published_at DESC, series_complete_yes DESC NULLS LAST) = 1
), current_vax AS (SELECT * FROM placed_current),
r AS (
    SELECT fips, left(date, 10) AS date, TRY_CAST(series_complete_yes AS BIGINT) AS value
    FROM current_vax WHERE fips <> 'UNK' AND TRY_CAST(series_complete_yes AS BIGINT) IS NOT NULL
), p AS (
    SELECT *, lag(date) OVER w AS prev_date, lag(value) OVER w AS prev_value
    FROM r WINDOW w AS (PARTITION BY fips ORDER BY date)
)
SELECT fips, date, prev_date, prev_value, value FROM p WHERE value < prev_value
