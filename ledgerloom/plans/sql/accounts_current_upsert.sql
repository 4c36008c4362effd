WITH {{landed}}
SELECT account_id, customer_name, account_status, credit_limit, current_balance, _record_valid_from,
       min(snapshot_date) OVER (PARTITION BY account_id) AS first_seen, _source_file
FROM snapshots QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY account_id)
