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
base AS (
    SELECT county_fips, left(date, 10) AS date, state_code, trips,
           max(CASE WHEN year = 2019 THEN trips END) OVER (PARTITION BY county_fips, month) AS baseline
    FROM clean
), ratios AS (
    SELECT *, CASE WHEN baseline <> 0 THEN trips / baseline END AS ratio FROM base
),
vax AS (
    SELECT * FROM vaccination_records
    WHERE substr(date, 9, 2) = '01'
    QUALIFY fips = 'UNK'
         OR row_number() OVER (PARTITION BY date, fips ORDER BY published_at DESC,
                                                      date DESC NULLS LAST,
                                                      fips DESC NULLS LAST,
                                                      mmwr_week DESC NULLS LAST,
                                                      recip_county DESC NULLS LAST,
                                                      recip_state DESC NULLS LAST,
                                                      completeness_pct DESC NULLS LAST,
                                                      administered_dose1_recip DESC NULLS LAST,
                                                      administered_dose1_pop_pct DESC NULLS LAST,
                                                      series_complete_yes DESC NULLS LAST,
                                                      series_complete_pop_pct DESC NULLS LAST,
                                                      series_complete_12plus DESC NULLS LAST,
                                                      series_complete_12pluspop_pct DESC NULLS LAST,
                                                      series_complete_18plus DESC NULLS LAST,
                                                      series_complete_18pluspop_pct DESC NULLS LAST,
                                                      series_complete_65plus DESC NULLS LAST,
                                                      series_complete_65pluspop_pct DESC NULLS LAST,
                                                      administered_dose1_recip_18plus DESC NULLS LAST,
                                                      administered_dose1_recip_18pluspop_pct DESC NULLS LAST,
                                                      administered_dose1_recip_65plus DESC NULLS LAST,
                                                      administered_dose1_recip_65pluspop_pct DESC NULLS LAST,
                                                      booster_doses DESC NULLS LAST,
                                                      booster_doses_vax_pct DESC NULLS LAST,
                                                      booster_doses_18plus DESC NULLS LAST,
                                                      booster_doses_65plus DESC NULLS LAST,
                                                      svi_ctgy DESC NULLS LAST,
                                                      metro_status DESC NULLS LAST,
                                                      census2019 DESC NULLS LAST) = 1
), vax_landed AS (
    SELECT DISTINCT * FROM vax
),
bands AS (
    SELECT left(date, 10) AS date, fips,
           CAST(floor(TRY_CAST(completeness_pct AS DOUBLE) / 10) * 10 AS INTEGER) AS band
    FROM vax_landed WHERE fips <> 'UNK'
)
SELECT r.date, b.band,
       CASE WHEN sum(r.baseline) <> 0 THEN sum(r.trips) / sum(r.baseline) END AS recovery,
       count(*) AS counties
FROM ratios r LEFT JOIN bands b ON b.fips = r.county_fips AND b.date = r.date
WHERE r.trips IS NOT NULL AND r.baseline IS NOT NULL
GROUP BY r.date, b.band
