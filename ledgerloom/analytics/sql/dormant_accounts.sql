WITH {{landed}},
report_day AS (SELECT max(load_date) FROM transactions),
states AS (
    SELECT *, min(snapshot_date) OVER (PARTITION BY account_id) AS first_listed
    FROM snapshots WHERE snapshot_date <= (FROM report_day)
    QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY account_id)
),
bought AS (
    SELECT account_id, max(transaction_date) AS last_purchase_date
    FROM purchases WHERE transaction_date <= (FROM report_day) GROUP BY ALL
)
FROM (SELECT account_id, last_purchase_date,
             ((FROM report_day) - coalesce(last_purchase_date, first_listed))::INTEGER AS idle_days,
             credit_limit, current_balance
      FROM states LEFT JOIN bought USING (account_id) WHERE account_status = 'ACTIVE')
WHERE idle_days >= 60
