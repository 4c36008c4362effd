WITH {{landed}}
SELECT t.load_date, t._source_row_number, t.transaction_id, t.account_id, t.transaction_date, t.amount,
       s.snapshot_date, s.account_status, s.credit_limit, s.current_balance
FROM typed t LEFT JOIN snapshots s ON s.account_id = t.account_id AND s.snapshot_date <= t.transaction_date
QUALIFY row_number() OVER (PARTITION BY t.load_date, t._source_row_number ORDER BY s.snapshot_date DESC) = 1
