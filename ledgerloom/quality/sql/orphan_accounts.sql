WITH {{landed}},
judged AS (
    SELECT *, first_snapshot_date IS NULL OR transaction_date < first_snapshot_date AS orphan
    FROM typed LEFT JOIN (SELECT account_id, min(snapshot_date) AS first_snapshot_date FROM snapshots GROUP BY ALL)
        USING (account_id)
)
SELECT account_id, count(*) AS transaction_rows, count(*) FILTER (orphan) AS orphan_rows,
       min(transaction_date) FILTER (orphan) AS first_orphan_date,
       max(transaction_date) FILTER (orphan) AS last_orphan_date,
       first_snapshot_date, if(first_snapshot_date IS NULL, 'NEVER_LISTED', 'LISTED_LATE') AS finding
FROM judged GROUP BY account_id, first_snapshot_date HAVING orphan_rows > 0
