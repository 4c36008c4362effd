WITH {{landed}},
pairs AS (
    SELECT account_id, snapshot_date, lag(snapshot_date) OVER w AS previous_date,
           lag(balance) OVER w AS previous_balance, balance AS reported_balance
    FROM snapshots WINDOW w AS (PARTITION BY account_id ORDER BY snapshot_date) QUALIFY previous_date IS NOT NULL
)
SELECT *, reported_balance - previous_balance + net_amount AS difference,
       CASE WHEN difference IS NULL THEN 'UNKNOWN' WHEN abs(difference) < 0.01 THEN 'MATCHED' ELSE 'BREAK' END AS status
FROM (SELECT s.*, count(p.net) AS posting_count, coalesce(sum(p.net), 0) AS net_amount
      FROM pairs s LEFT JOIN (FROM postings WHERE billable) p
        ON p.account_id = s.account_id
       AND p.transaction_date > s.previous_date AND p.transaction_date <= s.snapshot_date
      GROUP BY ALL)
