WITH {{inbox}}, {{landed}},
sides AS (
    SELECT true AS is_old, account_id, week_start_date, transaction_type, net FROM facts WHERE _is_resolvable
    UNION ALL
    SELECT false, account_id, date_trunc('week', transaction_date)::DATE, transaction_type,
           CASE debit_credit_indicator WHEN 'CR' THEN money WHEN 'DR' THEN -money END
    FROM typed JOIN revised_codes USING (transaction_code) WHERE debit_credit_indicator IS NOT NULL
)
SELECT account_id, week_start_date,
       count(*) FILTER (is_old) AS old_transactions, count(*) FILTER (NOT is_old) AS new_transactions,
       count(*) FILTER (is_old AND transaction_type = 'PURCHASE') AS old_purchases,
       count(*) FILTER (NOT is_old AND transaction_type = 'PURCHASE') AS new_purchases,
       coalesce(sum(net) FILTER (is_old), 0) AS old_net, coalesce(sum(net) FILTER (NOT is_old), 0) AS new_net
FROM sides GROUP BY account_id, week_start_date
HAVING old_transactions <> new_transactions OR old_purchases <> new_purchases OR old_net <> new_net
