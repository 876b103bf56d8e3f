WITH links AS (
    SELECT url,
           list_filter(
               regexp_extract_all(regexp_replace(html, '(?s)<!--.*?-->', '', 'g'),
                                  '(?i)<a\s(?:[^>]*?\s)?href\s*=\s*["'']?([^"''\s>]+)', 1),
               lambda h: regexp_matches(h, 'climdiv-(.*)cy-') AND NOT contains(h, 'norm')) AS hrefs
    FROM climate_index
), kept AS (
    SELECT url, hrefs[i] AS file_name, i AS position FROM links, range(1, len(hrefs) + 1) t(i)
)
SELECT CAST(position AS INTEGER) AS position, file_name, url || file_name AS file_url,
       regexp_extract(file_name, 'climdiv-(.*)cy-', 1) AS measure
FROM kept
