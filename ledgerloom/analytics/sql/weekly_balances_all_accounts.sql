WITH {{landed}}
SELECT w.account_id, w.week_start_date, s.balance AS closing_balance,
       (w.week_start_date + 6 - s.snapshot_date)::INTEGER AS snapshot_age_days,
       s.balance - lag(s.balance) OVER (PARTITION BY w.account_id ORDER BY w.week_start_date) AS balance_change,
       (SELECT count(side) FROM facts f
        WHERE f.account_id = w.account_id AND f.week_start_date = w.week_start_date) AS transaction_count
FROM (SELECT DISTINCT account_id, date_trunc('week', day)::DATE AS week_start_date FROM daily_states) w
ASOF JOIN snapshots s ON s.account_id = w.account_id AND w.week_start_date + 6 >= s.snapshot_date
