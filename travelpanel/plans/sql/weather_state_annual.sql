WITH lines AS (
    SELECT DISTINCT file_name, line FROM climate_lines
    WHERE contains(file_name, 'cy-') AND NOT contains(file_name, 'norm')
), parsed AS (
    SELECT file_name, CASE WHEN regexp_replace(line, '^\s+|\s+$', '', 'g') = '' THEN []
                ELSE regexp_split_to_array(regexp_replace(line, '^\s+|\s+$', '', 'g'), '\s+') END AS f FROM lines
), keyed AS (
    SELECT file_name, CASE WHEN length(left(f[1], length(f[1]) - 6)) < 5 THEN lpad(left(f[1], length(f[1]) - 6), 5, '0')
                ELSE left(f[1], length(f[1]) - 6) END AS fips, CAST(right(f[1], 4) AS INTEGER) AS year, f
    FROM parsed WHERE len(f) = 13
),
monthly AS (
    SELECT contains(file_name, 'hddccy-') AS heat, left(fips, 2) AS state, year, TRY_CAST(f[m + 1] AS DOUBLE) AS v
    FROM keyed, range(1, 13) t(m)
    WHERE contains(file_name, 'hddccy-') OR contains(file_name, 'cddccy-')
), kept AS (
    SELECT * FROM monthly WHERE v IS NOT NULL AND v NOT IN (-9.99, -99.9, -9999.0)
)
SELECT state, year,
       sum(v) FILTER (WHERE heat) AS hddc_sum,
       sum(v) FILTER (WHERE NOT heat) AS cddc_sum,
       count(*) FILTER (WHERE heat) AS hddc_values
FROM kept GROUP BY state, year
