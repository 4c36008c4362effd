WITH {{landed}}
SELECT account_id, date_trunc('month', day)::DATE AS month_start, count(*)::INTEGER AS covered_days,
       count(balance)::INTEGER AS known_days, avg(balance)::DOUBLE AS average_balance, max(balance) AS highest_balance
FROM daily_states GROUP BY ALL
