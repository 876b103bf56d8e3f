WITH vax AS (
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
)
SELECT * FROM vax_landed
