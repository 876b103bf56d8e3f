WITH r AS (
    SELECT * FROM election_returns WHERE county_fips IS NOT NULL AND year IN (2016, 2020)
), s AS (
    SELECT county_fips, state,
           CASE WHEN count(*) FILTER (WHERE year = 2016) > 0 AND sum(candidatevotes) FILTER (WHERE year = 2016) <> 0
                THEN coalesce(sum(candidatevotes) FILTER (WHERE year = 2016 AND party = 'DEMOCRAT'), 0)
                     / sum(candidatevotes) FILTER (WHERE year = 2016) END AS share_2016,
           CASE WHEN count(*) FILTER (WHERE year = 2020) > 0 AND sum(candidatevotes) FILTER (WHERE year = 2020) <> 0
                THEN coalesce(sum(candidatevotes) FILTER (WHERE year = 2020 AND party = 'DEMOCRAT'), 0)
                     / sum(candidatevotes) FILTER (WHERE year = 2020) END AS share_2020
    FROM r GROUP BY county_fips, state
)
SELECT format('{:05d}', county_fips) AS county_fips, state, share_2016, share_2020, share_2020 - share_2016 AS swing FROM s
