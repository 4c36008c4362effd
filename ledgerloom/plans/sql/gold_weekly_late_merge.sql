WITH {{landed}},
cut AS (SELECT max(load_date) - 7 FROM transactions),
loads AS (
    SELECT account_id, week_start_date, min(load_date) AS first_load, max(load_date) AS last_load
    FROM facts WHERE _is_resolvable GROUP BY ALL
)
SELECT m.*,
       CASE WHEN l.first_load > (FROM cut) THEN 'INSERTED'
            WHEN l.last_load > (FROM cut) OR m.closing_balance IS DISTINCT FROM (
                SELECT arg_max_null(current_balance, snapshot_date) FROM snapshots
                WHERE account_id = m.account_id AND snapshot_date <= m.week_end_date AND snapshot_date <= (FROM cut)
            ) THEN 'UPDATED'
            ELSE 'KEPT' END AS change
FROM weekly_mart m
JOIN loads l ON l.account_id IS NOT DISTINCT FROM m.account_id
            AND l.week_start_date IS NOT DISTINCT FROM m.week_start_date
