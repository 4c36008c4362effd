WITH words AS (
    SELECT doc_id, unnest(parts) AS word, generate_subscripts(parts, 1) AS number, len(parts) AS total
    FROM (SELECT doc_id, regexp_extract_all(text, '[^ \t-\r]+') AS parts FROM documents)
),
passages AS (
    SELECT *, string_agg(word, ' ') OVER (PARTITION BY doc_id ORDER BY number
                                          ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING) AS passage
    FROM words
),
starts AS (
    SELECT *, number + 19 <= total AND row_number() OVER (PARTITION BY passage ORDER BY doc_id, number) > 1 AS repeats
    FROM passages
),
judged AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY number ROWS 19 PRECEDING) AS removed FROM starts
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY number) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id) GROUP BY doc_id
