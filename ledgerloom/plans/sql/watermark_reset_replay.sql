WITH {{inbox}},
transactions AS (FROM bronze_transactions),
accounts AS (FROM bronze_accounts),
codes AS (
    SELECT *, DATE '0001-01-01' AS used_from, DATE '2025-02-02' AS used_to FROM bronze_transaction_codes
    UNION ALL BY NAME
    SELECT *, DATE '2025-02-03' AS used_from, DATE '9999-12-31' AS used_to FROM revised_codes
),
{{terms}}
SELECT * EXCLUDE (last_load_date), (SELECT max(load_date) FROM transactions) AS watermark FROM daily_mart
