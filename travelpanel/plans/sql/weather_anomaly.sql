WITH lines AS (
    SELECT DISTINCT file_name, line FROM climate_lines
    WHERE contains(file_name, 'tmpccy-') AND NOT contains(file_name, 'norm')
), parsed AS (
    SELECT CASE WHEN regexp_replace(line, '^\s+|\s+$', '', 'g') = '' THEN []
                ELSE regexp_split_to_array(regexp_replace(line, '^\s+|\s+$', '', 'g'), '\s+') END AS f FROM lines
), valid AS (
    SELECT f FROM parsed
    WHERE len(f) = 13 AND TRY_CAST(right(f[1], 4) AS INTEGER) IS NOT NULL
), monthly AS (
    SELECT CASE WHEN length(left(f[1], length(f[1]) - 6)) < 5 THEN lpad(left(f[1], length(f[1]) - 6), 5, '0')
                ELSE left(f[1], length(f[1]) - 6) END AS fips, CAST(right(f[1], 4) AS INTEGER) AS year,
           lpad(CAST(m AS VARCHAR), 2, '0') AS month, TRY_CAST(f[m + 1] AS DOUBLE) AS tmpc
    FROM valid, range(1, 13) t(m)
), kept AS (
    SELECT *, avg(CASE WHEN year BETWEEN 1991 AND 2020 THEN tmpc END) OVER (PARTITION BY fips, month) AS normal
    FROM monthly WHERE tmpc IS NULL OR tmpc NOT IN (-9.99, -99.9, -9999.0)
)
SELECT CAST(year AS VARCHAR) || '-' || month || '-01' AS date, fips, tmpc, normal, tmpc - normal AS anomaly
FROM kept WHERE year >= 2019
