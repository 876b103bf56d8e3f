SELECT * FROM trip_records WHERE level = 'State' AND state_fips = '01'
