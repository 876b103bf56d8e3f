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
src AS (
    SELECT format('{:02d}', STATE) AS state, 'census' AS source, STNAME AS value FROM census_estimates
    UNION ALL SELECT left(county_fips, 2), 'trips', state_code FROM landed
    UNION ALL SELECT left(format('{:05d}', county_fips), 2), 'elections', state
              FROM election_returns WHERE year = 2020 AND county_fips IS NOT NULL
    UNION ALL SELECT left(fips, 2), 'vax', recip_state FROM vax_landed
), folded AS (
    SELECT state,
           min(value) FILTER (WHERE source = 'census') AS census_name,
           min(value) FILTER (WHERE source = 'elections') AS election_name,
           min(value) FILTER (WHERE source = 'trips') AS trips_code,
           min(value) FILTER (WHERE source = 'vax') AS vax_code,
           bool_or(source <> 'vax') AS anchored
    FROM src WHERE state IS NOT NULL GROUP BY state
)
SELECT state, census_name, election_name, trips_code, vax_code,
       lower(regexp_replace(census_name, '^\s+|\s+$', '', 'g')) = lower(regexp_replace(election_name, '^\s+|\s+$', '', 'g')) AS names_match,
       trips_code = vax_code AS codes_match
FROM folded WHERE anchored
