WITH census_clean AS (
    SELECT format('{:02d}', STATE) || format('{:03d}', COUNTY) AS fips,
           STNAME,
           CAST(AGE18PLUS_TOT AS DECIMAL(18,0)) AS AGE18PLUS_TOT,
           CAST(AGE18PLUS_FEM AS DECIMAL(18,0)) AS AGE18PLUS_FEM,
           CAST(AGE18PLUS_MALE AS DECIMAL(18,0)) AS AGE18PLUS_MALE,
           CAST((((20000 * (AGE18PLUS_FEM) + (AGE18PLUS_TOT)) // (2 * (AGE18PLUS_TOT))) / 10000.0) AS DECIMAL(23,4)) AS AGE18PLUS_PCT_FEM
    FROM census_estimates WHERE YEAR = 14
)
SELECT * FROM census_clean
