WITH {{inbox}},
expected AS (
    SELECT unnest(['transactions_', 'accounts_']) || strftime(day, '%Y-%m-%d') || '.csv' AS file_name
    FROM (SELECT unnest(generate_series(min(load_date), max(load_date), INTERVAL 1 DAY)) AS day FROM judged_files)
),
landed_before AS (
    SELECT 'transactions' AS feed, _source_file FROM bronze_transactions
    UNION SELECT 'accounts', _source_file FROM bronze_accounts
    UNION SELECT 'codes', _source_file FROM bronze_transaction_codes
),
outcomes AS (
    SELECT f.file_name,
           CASE WHEN f.feed IS NULL THEN 'IGNORED' WHEN malformed THEN 'MALFORMED'
                WHEN names_audit_column THEN 'AUDIT_COLUMN' WHEN b.feed IS NOT NULL THEN 'ALREADY_LANDED'
                ELSE 'LANDED' END AS outcome
    FROM judged_files f LEFT JOIN landed_before b ON b.feed = f.feed AND b._source_file = f.file_name
    UNION ALL
    SELECT file_name, 'MISSING' FROM expected ANTI JOIN inbox_files USING (file_name)
)
SELECT file_name, outcome, count(r._source_file) FILTER (outcome = 'LANDED') AS rows_written
FROM outcomes LEFT JOIN inbox_rows r ON r._source_file = file_name GROUP BY ALL
