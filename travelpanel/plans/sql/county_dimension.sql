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
keys AS (
    SELECT county_fips FROM landed WHERE county_fips IS NOT NULL
    UNION SELECT format('{:02d}', STATE) || format('{:03d}', COUNTY) FROM census_estimates WHERE YEAR = 14
    UNION SELECT format('{:05d}', FIPS_code) FROM urban_rural_codes
    UNION SELECT format('{:05d}', county_fips) FROM election_returns WHERE year = 2020 AND county_fips IS NOT NULL
)
SELECT k.county_fips,
       (SELECT arg_max(county, left(date, 10)) FROM landed l WHERE l.county_fips = k.county_fips) AS trips_name,
       (SELECT min(CTYNAME) FROM census_estimates c
         WHERE c.YEAR = 14 AND format('{:02d}', c.STATE) || format('{:03d}', c.COUNTY) = k.county_fips) AS census_name,
       (SELECT min(County_name) FROM urban_rural_codes u WHERE format('{:05d}', u.FIPS_code) = k.county_fips) AS urban_name,
       (SELECT min(county_name) FROM election_returns e
         WHERE e.year = 2020 AND e.county_fips IS NOT NULL AND format('{:05d}', e.county_fips) = k.county_fips) AS election_name,
       (SELECT min(CASE WHEN _2013_code <= 4 THEN 'Metro' WHEN _2013_code > 4 THEN 'Not Metro' END)
          FROM urban_rural_codes u WHERE format('{:05d}', u.FIPS_code) = k.county_fips) AS ruca,
       EXISTS (SELECT 1 FROM landed l WHERE l.county_fips = k.county_fips) AS in_trips,
       EXISTS (SELECT 1 FROM census_estimates c
                WHERE c.YEAR = 14 AND format('{:02d}', c.STATE) || format('{:03d}', c.COUNTY) = k.county_fips) AS in_census,
       EXISTS (SELECT 1 FROM urban_rural_codes u WHERE format('{:05d}', u.FIPS_code) = k.county_fips) AS in_urban,
       EXISTS (SELECT 1 FROM election_returns e
                WHERE e.year = 2020 AND e.county_fips IS NOT NULL AND format('{:05d}', e.county_fips) = k.county_fips) AS in_elections
FROM keys k
