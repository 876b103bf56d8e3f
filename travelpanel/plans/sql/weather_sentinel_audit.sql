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
)
SELECT file_name, year,
       CAST(sum(len(list_filter(f[2:13], lambda x: TRY_CAST(x AS DOUBLE) IN (-9.99, -99.9, -9999.0)))) AS BIGINT) AS sentinels,
       count(*) AS lines
FROM keyed GROUP BY file_name, year
