WITH {{landed}},
steps AS (
    SELECT account_id, snapshot_date AS change_date, row_number() OVER w AS place,
           lag(account_status) OVER w AS old_status, account_status AS new_status,
           lag(credit_limit) OVER w AS old_limit, credit_limit AS new_limit
    FROM snapshots WINDOW w AS (PARTITION BY account_id ORDER BY snapshot_date)
)
SELECT account_id, change_date,
       CASE WHEN place = 1 THEN 'NEW' WHEN old_limit IS NOT DISTINCT FROM new_limit THEN 'STATUS'
            WHEN old_status IS NOT DISTINCT FROM new_status THEN 'LIMIT' ELSE 'BOTH' END AS change,
       old_status, new_status, old_limit, new_limit
FROM steps WHERE place = 1 OR old_status IS DISTINCT FROM new_status OR old_limit IS DISTINCT FROM new_limit
