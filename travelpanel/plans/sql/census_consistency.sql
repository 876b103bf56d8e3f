SELECT STATE, COUNTY, YEAR,
       AGE18PLUS_TOT - (AGE18PLUS_MALE + AGE18PLUS_FEM) AS adult_gap,
       POPESTIMATE - (POPEST_MALE + POPEST_FEM) AS pop_gap
FROM census_estimates
WHERE coalesce(AGE18PLUS_TOT - (AGE18PLUS_MALE + AGE18PLUS_FEM), 0) <> 0
   OR coalesce(POPESTIMATE - (POPEST_MALE + POPEST_FEM), 0) <> 0
