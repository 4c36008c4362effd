WITH {{landed}}
SELECT day AS as_of_date, account_status, count(*) AS accounts, coalesce(sum(balance), 0) AS total_balance,
       coalesce(sum(credit), 0) AS total_limit, count(*) FILTER (balance IS NULL) AS unknown_balance_accounts,
       count(*) FILTER (current_balance > credit_limit) AS over_limit_accounts
FROM daily_states GROUP BY ALL
