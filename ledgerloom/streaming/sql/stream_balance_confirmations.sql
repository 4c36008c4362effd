WITH {{landed}}
SELECT a.*, min(s.snapshot_date) AS confirmed_on, arg_min_null(s.current_balance, s.snapshot_date) AS confirmed_balance
FROM (SELECT account_id, load_date, count(*) AS transaction_rows
      FROM transactions WHERE account_id IS NOT NULL GROUP BY ALL) a
LEFT JOIN snapshots s ON s.account_id = a.account_id AND s.snapshot_date BETWEEN a.load_date AND a.load_date + 3
GROUP BY ALL
