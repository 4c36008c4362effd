WITH {{landed}},
ranked AS (
    SELECT week_start_date,
           (row_number() OVER (PARTITION BY week_start_date ORDER BY sum(spend) DESC, merchant_name))::INTEGER
               AS spend_rank,
           merchant_name, sum(spend) AS total_spend, count(*) AS purchase_count, count(DISTINCT account_id) AS accounts,
           sum(spend)::DOUBLE / nullif(sum(sum(spend)) OVER (PARTITION BY week_start_date), 0)::DOUBLE AS spend_share
    FROM purchases WHERE merchant_name <> '' GROUP BY week_start_date, merchant_name
)
SELECT r.*, p.spend_rank AS previous_rank
FROM ranked r LEFT JOIN ranked p ON p.merchant_name = r.merchant_name AND p.week_start_date = r.week_start_date - 7
WHERE r.spend_rank <= 10
