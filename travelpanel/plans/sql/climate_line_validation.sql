WITH p AS (
    SELECT file_name, line, CASE WHEN regexp_replace(line, '^\s+|\s+$', '', 'g') = '' THEN []
                ELSE regexp_split_to_array(regexp_replace(line, '^\s+|\s+$', '', 'g'), '\s+') END AS f FROM climate_lines
), r AS (
    SELECT file_name, line, CAST(len(f) AS INTEGER) AS fields,
           CASE WHEN len(f) = 0 THEN 'blank'
                WHEN len(f) <> 13 THEN 'field_count'
                WHEN NOT regexp_full_match(f[1], '[0-9]{11}') THEN 'bad_code'
                WHEN len(list_filter(f[2:13], lambda x: NOT regexp_full_match(x, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)'))) > 0 THEN 'bad_value'
           END AS reason
    FROM p
)
SELECT * FROM r WHERE reason IS NOT NULL
