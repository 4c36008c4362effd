WITH entries AS (
    SELECT 'transactions' AS feed, _source_file AS source_file FROM bronze_transactions
    UNION ALL SELECT 'accounts', _source_file FROM bronze_accounts
    UNION ALL SELECT 'transaction_codes', _source_file FROM bronze_transaction_codes
    UNION ALL BY NAME FROM bronze_receipts
)
SELECT feed, source_file, count(receipt_id) AS receipts,
       if(count(rows_written) = receipts, sum(rows_written), NULL)::BIGINT AS expected_rows,
       count(*) - receipts AS stored_rows,
       stored_rows - expected_rows AS difference,
       CASE WHEN expected_rows IS NULL THEN 'UNVERIFIED' WHEN difference = 0 THEN 'OK' WHEN stored_rows = 0 THEN 'LOST'
            WHEN difference < 0 THEN 'SHORT' ELSE 'EXCESS' END AS status
FROM entries GROUP BY feed, source_file
