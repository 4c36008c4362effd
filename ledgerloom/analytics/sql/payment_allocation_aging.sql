WITH {{landed}},
entries AS (
    SELECT account_id, transaction_date, (SELECT max(load_date) FROM transactions) - transaction_date AS days_old,
           greatest(spend, 0) AS charged, greatest(net, 0) AS credited
    FROM postings WHERE billable
),
allocated AS (
    SELECT *, sum(charged) OVER (PARTITION BY account_id ORDER BY transaction_date
                                 ROWS UNBOUNDED PRECEDING) - charged AS ahead,
           charged - least(charged, greatest(sum(credited) OVER (PARTITION BY account_id) - ahead, 0)) AS unpaid
    FROM entries WHERE days_old >= 0
)
SELECT account_id, sum(charged) AS total_charges, sum(credited) AS total_credits,
       sum(if(days_old <= 30, unpaid, 0)) AS unpaid_0_30,
       sum(if(days_old BETWEEN 31 AND 60, unpaid, 0)) AS unpaid_31_60,
       sum(if(days_old BETWEEN 61 AND 90, unpaid, 0)) AS unpaid_61_90,
       sum(if(days_old > 90, unpaid, 0)) AS unpaid_over_90,
       greatest(total_credits - total_charges, 0) AS unapplied_credit,
       min(transaction_date) FILTER (unpaid > 0) AS oldest_unpaid_date
FROM allocated GROUP BY account_id
