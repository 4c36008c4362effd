WITH {{landed}},
days AS (
    SELECT account_id, transaction_date, count(*) AS posting_count, sum(least(net, 0)) AS debits,
           sum(greatest(net, 0)) AS credits
    FROM postings WHERE billable GROUP BY ALL
)
SELECT d.*, sum(e.debits + e.credits) AS running_net,
       sum(e.debits + e.credits) FILTER (d.transaction_date - e.transaction_date < 7) AS net_7_days,
       sum(e.debits + e.credits) FILTER (d.transaction_date - e.transaction_date < 30) AS net_30_days
FROM days d JOIN days e ON e.account_id = d.account_id AND e.transaction_date <= d.transaction_date GROUP BY ALL
