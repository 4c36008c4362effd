WITH {{landed}},
runs AS (
    SELECT run_number, (SELECT max(load_date) FROM transactions) - days AS cut
    FROM (VALUES (1, 14), (2, 7), (3, 0)) v(run_number, days)
)
SELECT run_number, table_name, folder || '/manifest.txt' AS location, visible_rows,
       if(run_number = 3, visible_rows, NULL) AS stored_rows
FROM runs, LATERAL (
    SELECT 'silver_transactions', 'silver/transactions', count(*) FROM facts WHERE load_date <= cut
    UNION ALL
    SELECT 'silver_accounts', 'silver/accounts', count(*) FROM history WHERE (_record_valid_from > cut) IS NOT TRUE
    UNION ALL
    SELECT 'silver_transaction_codes', 'silver/transaction_codes', count(*) FROM codes
    UNION ALL
    SELECT 'gold_daily_summary', 'gold/daily_summary', count(DISTINCT row(transaction_date))
    FROM facts WHERE _is_resolvable AND load_date <= cut
    UNION ALL
    SELECT 'gold_weekly_account_summary', 'gold/weekly_account_summary',
           count(DISTINCT row(account_id, week_start_date))
    FROM facts WHERE _is_resolvable AND load_date <= cut
) counted(table_name, folder, visible_rows)
