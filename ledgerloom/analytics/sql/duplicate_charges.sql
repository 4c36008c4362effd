WITH {{landed}}
SELECT account_id, merchant_name, transaction_date, spend, count(DISTINCT transaction_id) AS charges,
       min(transaction_id) AS first_transaction_id, max(transaction_id) AS last_transaction_id,
       (spend * (charges - 1))::DECIMAL(38, 4) AS excess_spend
FROM purchases WHERE spend > 0 AND transaction_id <> '' AND merchant_name <> '' GROUP BY 1, 2, 3, 4 HAVING charges > 1
