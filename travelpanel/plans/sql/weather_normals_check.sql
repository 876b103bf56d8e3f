WITH lines AS (
    SELECT DISTINCT file_name, line FROM climate_lines WHERE contains(file_name, 'cy-')
), parsed AS (
    SELECT contains(file_name, 'norm') AS is_norm,
           CASE WHEN contains(file_name, 'norm') THEN regexp_extract(file_name, 'climdiv-norm-(.*)cy-', 1)
                ELSE regexp_extract(file_name, 'climdiv-(.*)cy-', 1) END AS measure,
           CASE WHEN regexp_replace(line, '^\s+|\s+$', '', 'g') = '' THEN []
                ELSE regexp_split_to_array(regexp_replace(line, '^\s+|\s+$', '', 'g'), '\s+') END AS f
    FROM lines
), keyed AS (
    SELECT is_norm, measure, CASE WHEN length(left(f[1], length(f[1]) - 6)) < 5 THEN lpad(left(f[1], length(f[1]) - 6), 5, '0')
                ELSE left(f[1], length(f[1]) - 6) END AS fips, CAST(right(f[1], 4) AS INTEGER) AS year, f
    FROM parsed WHERE len(f) = 13
), monthly AS (
    SELECT is_norm, measure, fips, year, lpad(CAST(m AS VARCHAR), 2, '0') AS month, TRY_CAST(f[m + 1] AS DOUBLE) AS value
    FROM keyed, range(1, 13) t(m)
), kept AS (
    SELECT * FROM monthly WHERE coalesce(value NOT IN (-9.99, -99.9, -9999.0), true)
), computed AS (
    SELECT fips, measure, month, avg(value) AS computed_normal, count(value) AS years
    FROM kept WHERE NOT is_norm AND year BETWEEN 1991 AND 2020 GROUP BY 1, 2, 3
), published AS (
    SELECT fips, measure, month, max(value) AS published_normal FROM kept WHERE is_norm GROUP BY 1, 2, 3
)
SELECT p.fips, p.measure, p.month, p.published_normal, c.computed_normal, c.years,
       p.published_normal - c.computed_normal AS difference
FROM published p LEFT JOIN computed c ON c.fips = p.fips AND c.measure = p.measure AND c.month = p.month
