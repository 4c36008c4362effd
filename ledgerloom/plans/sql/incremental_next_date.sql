WITH {{inbox}},
last_load AS (SELECT max(load_date) FROM bronze_transactions),
next_load AS (
    SELECT min(load_date) FROM sound_files
    WHERE feed = 'transactions' AND load_date > coalesce((FROM last_load), DATE '0001-01-01')
),
transactions AS (FROM bronze_transactions UNION ALL BY NAME FROM inbox_transactions WHERE load_date = (FROM next_load)),
accounts AS (FROM bronze_accounts),
codes AS (SELECT *, DATE '0001-01-01' AS used_from, DATE '9999-12-31' AS used_to FROM bronze_transaction_codes),
{{terms}}
SELECT * EXCLUDE (last_load_date), coalesce((FROM next_load), (FROM last_load)) AS watermark FROM daily_mart
