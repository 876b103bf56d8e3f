WITH placed_current AS (
    SELECT date, fips, published_at, recip_state, series_complete_yes FROM vaccination_records
    WHERE fips <> 'UNK'
    QUALIFY row_number() OVER (PARTITION BY date, fips ORDER BY published_at DESC, recip_state DESC NULLS LAST, series_complete_yes DESC NULLS LAST) = 1
), unplaced AS (
    SELECT DISTINCT * FROM vaccination_records WHERE fips = 'UNK'
), current_vax AS (
    SELECT date, fips, published_at, recip_state, series_complete_yes FROM placed_current UNION ALL SELECT date, fips, published_at, recip_state, series_complete_yes FROM unplaced
)
SELECT recip_state, left(date, 10) AS date,
       sum(TRY_CAST(series_complete_yes AS BIGINT)) AS series_total,
       coalesce(sum(TRY_CAST(series_complete_yes AS BIGINT)) FILTER (WHERE fips = 'UNK'), 0) AS series_unknown,
       count(*) FILTER (WHERE fips <> 'UNK') AS counties
FROM current_vax GROUP BY 1, 2
