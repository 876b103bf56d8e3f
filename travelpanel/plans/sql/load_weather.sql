WITH kept_files AS (
    SELECT DISTINCT file_name, regexp_extract(file_name, 'climdiv-(.*)cy-', 1) AS measure
    FROM climate_lines
    WHERE regexp_matches(file_name, 'climdiv-(.*)cy-') AND NOT contains(file_name, 'norm')
), w_parsed AS (
    SELECT k.measure, CASE WHEN regexp_replace(line, '^\s+|\s+$', '', 'g') = '' THEN []
                ELSE regexp_split_to_array(regexp_replace(line, '^\s+|\s+$', '', 'g'), '\s+') END AS f
    FROM climate_lines c JOIN kept_files k ON k.file_name = c.file_name
), w_keyed AS (
    SELECT measure, CASE WHEN length(left(f[1], length(f[1]) - 6)) < 5 THEN lpad(left(f[1], length(f[1]) - 6), 5, '0')
                ELSE left(f[1], length(f[1]) - 6) END AS fips, CAST(right(f[1], 4) AS INTEGER) AS year, f
    FROM w_parsed WHERE len(f) = 13
), w_long AS (
    SELECT measure, CAST(year AS VARCHAR) || '-' || lpad(CAST(m AS VARCHAR), 2, '0') || '-01' AS date,
           fips, TRY_CAST(f[m + 1] AS DOUBLE) AS value
    FROM w_keyed, range(1, 13) t(m)
    WHERE year >= 2019
), w_kept AS (
    SELECT measure, date, fips, max(value) AS value
    FROM w_long WHERE coalesce(value NOT IN (-9.99, -99.9, -9999.0), true)
    GROUP BY measure, date, fips
), weather AS (
    SELECT a.date, a.fips, a.value AS cddc,
           h.value AS hddc, p.value AS pcpn, x.value AS tmax, n.value AS tmin, t.value AS tmpc
    FROM (SELECT * FROM w_kept WHERE measure = 'cddc') a
    LEFT JOIN (SELECT * FROM w_kept WHERE measure = 'hddc') h ON h.date = a.date AND h.fips = a.fips
    LEFT JOIN (SELECT * FROM w_kept WHERE measure = 'pcpn') p ON p.date = a.date AND p.fips = a.fips
    LEFT JOIN (SELECT * FROM w_kept WHERE measure = 'tmax') x ON x.date = a.date AND x.fips = a.fips
    LEFT JOIN (SELECT * FROM w_kept WHERE measure = 'tmin') n ON n.date = a.date AND n.fips = a.fips
    LEFT JOIN (SELECT * FROM w_kept WHERE measure = 'tmpc') t ON t.date = a.date AND t.fips = a.fips
)
SELECT * FROM weather
