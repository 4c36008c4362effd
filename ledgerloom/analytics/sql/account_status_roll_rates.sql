WITH {{landed}},
moves AS (
    SELECT o.day + 1 AS month_start, o.account_status AS from_status, c.account_status AS to_status,
           count(*) AS accounts, coalesce(sum(o.balance), 0) AS opening_balance
    FROM daily_states o ASOF JOIN snapshots c ON c.account_id = o.account_id AND last_day(o.day + 1) >= c.snapshot_date
    WHERE o.day = last_day(o.day) AND o.day < (SELECT max(snapshot_date) FROM snapshots)
    GROUP BY ALL
)
SELECT *, accounts / sum(accounts) OVER (PARTITION BY month_start, from_status) AS roll_rate FROM moves
