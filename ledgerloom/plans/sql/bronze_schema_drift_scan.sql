WITH {{inbox}},
cells AS (
    SELECT c.feed, c.column_name, r.load_date, r.fields[list_position(r.header, c.column_name)] AS text
    FROM (SELECT DISTINCT feed, unnest(header) AS column_name FROM sound_files WHERE feed <> 'codes') c
    LEFT JOIN inbox_rows r USING (feed)
)
SELECT feed, column_name, count(load_date) FILTER (text IS NULL) AS absent_rows,
       count(*) FILTER (text = '') AS empty_rows, count(*) FILTER (text <> '') AS filled_rows,
       min(load_date) FILTER (text IS NOT NULL) AS first_load_date,
       max(load_date) FILTER (text IS NOT NULL) AS last_load_date
FROM cells GROUP BY ALL
