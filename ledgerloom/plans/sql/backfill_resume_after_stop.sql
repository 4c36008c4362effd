WITH {{inbox}},
transactions AS (FROM inbox_transactions),
accounts AS (FROM inbox_accounts),
codes AS (SELECT *, DATE '0001-01-01' AS used_from, DATE '9999-12-31' AS used_to FROM inbox_codes),
{{terms}}
SELECT d.load_date,
       (SELECT count(*) FROM transactions WHERE load_date = d.load_date) AS transaction_rows,
       (SELECT count(*) FROM accounts WHERE load_date = d.load_date) AS account_rows,
       (SELECT count(*) FROM facts WHERE load_date = d.load_date) AS fact_rows,
       (SELECT sum(net) FROM facts WHERE load_date = d.load_date) AS total_signed_amount,
       if(d.load_date <= DATE '2025-03-18', 1, 2) AS landed_in_attempt
FROM (SELECT DISTINCT load_date FROM sound_files WHERE feed <> 'codes') d
