WITH {{landed}},
cells AS (
    SELECT 'transactions' AS feed, _source_file, unnest(['transaction_date', 'amount']) AS column_name,
           unnest([transaction_date, amount]) AS text
    FROM transactions
    UNION ALL
    SELECT 'accounts', _source_file,
           unnest(['credit_limit', 'current_balance', 'open_date', 'billing_cycle_start', 'billing_cycle_end']),
           unnest([credit_limit, current_balance, open_date, billing_cycle_start, billing_cycle_end])
    FROM accounts
),
judged AS (
    SELECT feed, _source_file, column_name, text, trim(text, ' ') = '' AS blank,
           CASE WHEN column_name LIKE '%date' THEN day IS NOT NULL
                WHEN column_name LIKE 'billing%' THEN whole IS NOT NULL
                ELSE number IS NOT NULL END AS readable,
           count(*) OVER (PARTITION BY feed, _source_file, column_name, text) AS uses
    FROM cells LEFT JOIN readings USING (text)
)
SELECT feed, _source_file, column_name, count(*) FILTER (text IS NULL) AS null_rows,
       count(*) FILTER (blank) AS blank_rows,
       count(*) FILTER (NOT blank AND NOT readable) AS unreadable_rows, count(*) FILTER (readable) AS readable_rows,
       first(text ORDER BY uses DESC, text) FILTER (NOT blank AND NOT readable) AS commonest_unreadable
FROM judged GROUP BY ALL
