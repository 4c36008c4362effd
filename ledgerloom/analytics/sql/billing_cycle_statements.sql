WITH {{landed}},
cycled AS (
    SELECT p.*, if(s.billing_cycle_end BETWEEN 1 AND 31, s.billing_cycle_end, 31) AS cycle_day
    FROM (FROM postings WHERE billable) p
    ASOF LEFT JOIN snapshots s ON s.account_id = p.account_id AND p.transaction_date >= s.snapshot_date
),
statements AS (
    SELECT account_id,
           list_min([d::DATE FOR d IN generate_series(transaction_date, transaction_date + 31, INTERVAL 1 DAY)
                     IF day(d) = least(cycle_day, day(last_day(d)))]) AS statement_date,
           count(*) AS posting_count, sum(net) AS net_amount,
           sum(if(transaction_type = 'PURCHASE', net, 0)) AS purchases,
           sum(if(transaction_type = 'PAYMENT', net, 0)) AS payments,
           sum(if(transaction_type = 'FEE', net, 0)) AS fees, sum(if(transaction_type = 'INTEREST', net, 0)) AS interest
    FROM cycled GROUP BY 1, 2
)
SELECT t.*, s.balance AS closing_balance
FROM statements t ASOF LEFT JOIN snapshots s ON s.account_id = t.account_id AND t.statement_date >= s.snapshot_date
