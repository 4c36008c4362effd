WITH listed AS (
    SELECT transaction_code, count(*) AS n, count(*) FILTER (debit_credit_indicator NOT IN ('DR', 'CR')) AS invalid,
           count(debit_credit_indicator) AS sided
    FROM bronze_transaction_codes GROUP BY ALL
),
used AS (
    SELECT transaction_code, count(*) AS n, min(load_date) AS first_load_date, max(load_date) AS last_load_date
    FROM bronze_transactions GROUP BY ALL
)
SELECT coalesce(l.transaction_code, u.transaction_code) AS transaction_code, coalesce(l.n, 0) AS list_rows,
       coalesce(l.invalid, 0) AS invalid_side_rows, coalesce(u.n, 0) AS transaction_rows,
       first_load_date, last_load_date,
       CASE WHEN l.transaction_code IS NULL THEN 'UNKNOWN' WHEN l.invalid > 0 THEN 'INVALID_SIDE'
            WHEN l.sided < l.n THEN 'NO_SIDE' WHEN l.n > 1 THEN 'REPEATED' WHEN u.n IS NULL THEN 'UNUSED'
            ELSE 'OK' END AS finding
FROM listed l FULL JOIN used u ON l.transaction_code IS NOT DISTINCT FROM u.transaction_code
