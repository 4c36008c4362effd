WITH {{inbox}},
new_files AS (
    SELECT file_name, feed, load_date,
           file_name = 'accounts_2025-03-16.csv'
           OR make_timestamp(epoch_us(delivered_at))::DATE - load_date >= 2 AS held
    FROM sound_files JOIN inbox_files USING (file_name)
    WHERE feed = 'transactions' AND file_name NOT IN (SELECT _source_file FROM bronze_transactions)
       OR feed = 'accounts' AND file_name NOT IN (SELECT _source_file FROM bronze_accounts)
),
mark AS (
    SELECT max(load_date)
    FROM (SELECT load_date FROM bronze_transactions
          UNION ALL
          SELECT load_date FROM new_files WHERE feed = 'transactions' AND NOT held)
),
loaded AS (SELECT file_name FROM new_files WHERE NOT held OR load_date <= (FROM mark)),
late AS (SELECT file_name FROM new_files WHERE held),
transactions AS (
    FROM bronze_transactions UNION ALL BY NAME FROM inbox_transactions WHERE _source_file IN (FROM loaded)
),
accounts AS (FROM bronze_accounts UNION ALL BY NAME FROM inbox_accounts WHERE _source_file IN (FROM loaded)),
codes AS (SELECT *, DATE '0001-01-01' AS used_from, DATE '9999-12-31' AS used_to FROM bronze_transaction_codes),
{{terms}},
counts AS (
    SELECT account_id, week_start_date, count(*) AS all_facts,
           count(*) FILTER (_source_file IN (FROM late)) AS late_facts
    FROM facts WHERE _is_resolvable GROUP BY 1, 2
),
earlier_balances AS (
    SELECT account_id, file_date, _source_row_number, _source_file, number
    FROM ranked_accounts LEFT JOIN readings ON text = current_balance
    WHERE _source_file NOT IN (FROM late)
)
SELECT m.*, c.late_facts,
       c.late_facts < c.all_facts AND m.closing_balance IS DISTINCT FROM (
           SELECT number FROM earlier_balances WHERE account_id = m.account_id AND file_date <= m.week_end_date
           ORDER BY file_date DESC, _source_row_number DESC, _source_file DESC LIMIT 1
       ) AS balance_changed,
       (FROM mark) AS watermark
FROM weekly_mart m
JOIN counts c ON c.account_id IS NOT DISTINCT FROM m.account_id
             AND c.week_start_date IS NOT DISTINCT FROM m.week_start_date
