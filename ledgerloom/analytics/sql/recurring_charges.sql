WITH {{landed}},
days AS (
    SELECT *, transaction_date - lag(transaction_date)
              OVER (PARTITION BY account_id, merchant_name, spend ORDER BY transaction_date) AS gap
    FROM (SELECT DISTINCT account_id, merchant_name, spend, transaction_date
          FROM purchases WHERE spend > 0 AND merchant_name <> '')
),
series AS (
    SELECT *, max(if(gap BETWEEN 26 AND 35, NULL, transaction_date))
              OVER (PARTITION BY account_id, merchant_name, spend ORDER BY transaction_date) AS first_date
    FROM days
)
SELECT account_id, merchant_name, spend, first_date, max(transaction_date) AS last_date, count(*) AS charges,
       (SELECT max(load_date) FROM transactions) <= last_date + 35 AS still_running
FROM series GROUP BY 1, 2, 3, 4 HAVING charges >= 3
