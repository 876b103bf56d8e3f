WITH lines AS (
    SELECT DISTINCT file_name, line FROM climate_lines WHERE file_name = 'climdiv-tmpccy-v2.1.0-20261204'
), parsed AS (
    SELECT CASE WHEN regexp_replace(line, '^\s+|\s+$', '', 'g') = '' THEN []
                ELSE regexp_split_to_array(regexp_replace(line, '^\s+|\s+$', '', 'g'), '\s+') END AS f FROM lines
), keyed AS (
    SELECT CASE WHEN length(left(f[1], length(f[1]) - 6)) < 5 THEN lpad(left(f[1], length(f[1]) - 6), 5, '0')
                ELSE left(f[1], length(f[1]) - 6) END AS fips, CAST(right(f[1], 4) AS INTEGER) AS year, f
    FROM parsed WHERE len(f) = 13
), monthly AS (
    SELECT CAST(year AS VARCHAR) || '-' || lpad(CAST(m AS VARCHAR), 2, '0') || '-01' AS date,
           fips, year, TRY_CAST(f[m + 1] AS DOUBLE) AS tmpc
    FROM keyed, range(1, 13) t(m)
)
SELECT date, fips, tmpc FROM monthly
WHERE year >= 2019 AND coalesce(tmpc NOT IN (-9.99, -99.9, -9999.0), true)
