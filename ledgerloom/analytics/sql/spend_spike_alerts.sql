WITH {{landed}},
days AS (SELECT account_id, transaction_date, count(*) AS purchase_count, sum(spend) AS day_spend
         FROM purchases GROUP BY ALL),
baselines AS (
    SELECT d.*, count(*)::INTEGER AS baseline_days, median(e.day_spend::DECIMAL(30, 6)) AS usual
    FROM days d JOIN days e ON e.account_id = d.account_id AND d.transaction_date - e.transaction_date BETWEEN 1 AND 30
    GROUP BY ALL
)
SELECT * EXCLUDE (usual), usual::DOUBLE AS usual_spend, day_spend::DOUBLE / usual::DOUBLE AS spike_ratio
FROM baselines WHERE baseline_days >= 5 AND usual > 0 AND day_spend > 5 * usual
