WITH {{landed}},
overs AS (
    SELECT account_id, snapshot_date, balance - credit AS excess,
           (SELECT min(n.snapshot_date) FROM snapshots n
            WHERE n.account_id = s.account_id AND n.snapshot_date > s.snapshot_date
              AND (n.balance > n.credit) IS NOT TRUE) AS end_date
    FROM snapshots s WHERE balance > credit
)
SELECT account_id, min(snapshot_date) AS start_date, end_date,
       (coalesce(end_date, (SELECT max(snapshot_date) + 1 FROM snapshots)) - start_date)::INTEGER AS days_over,
       count(*) AS snapshot_count, max(excess) AS peak_excess
FROM overs GROUP BY account_id, end_date
