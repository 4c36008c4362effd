WITH {{landed}},
leveled AS (
    SELECT *, unnest(['TYPE_CHANNEL', 'TYPE', 'CHANNEL', 'MONTH']) AS level
    FROM facts WHERE _is_resolvable AND transaction_date IS NOT NULL
)
SELECT date_trunc('month', transaction_date)::DATE AS month_start, level,
       if(level LIKE 'TYPE%', transaction_type, NULL) AS transaction_type,
       if(level LIKE '%CHANNEL', channel, NULL) AS channel,
       count(*) AS transaction_count, sum(net) AS net_amount, count(DISTINCT account_id) AS active_accounts
FROM leveled GROUP BY 1, 2, 3, 4
