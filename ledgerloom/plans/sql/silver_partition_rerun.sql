WITH {{inbox}},
last_load AS (SELECT max(load_date) FROM bronze_transactions),
transactions AS (FROM bronze_transactions),
accounts AS (FROM bronze_accounts),
codes AS (
    SELECT *, DATE '0001-01-01' AS used_from, (FROM last_load) - 1 AS used_to FROM bronze_transaction_codes
    UNION ALL BY NAME
    SELECT *, (FROM last_load) AS used_from, (FROM last_load) AS used_to FROM revised_codes
),
{{terms}}
SELECT load_date, count(*) AS fact_rows, count(*) FILTER (side IS NULL) AS unresolvable_rows,
       count(*) FILTER (_signed_amount IS NULL) AS null_signed_rows, sum(net) AS total_signed_amount,
       load_date = max(load_date) OVER () AS rerun, if(rerun, null_signed_rows = 0, NULL) AS passed
FROM facts GROUP BY load_date
