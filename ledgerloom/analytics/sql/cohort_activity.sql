WITH {{landed}},
members AS (
    SELECT *, count(*) OVER (PARTITION BY cohort_month) AS cohort_accounts
    FROM (SELECT account_id, date_trunc('month', arg_max_null(open_date, snapshot_date))::DATE AS cohort_month
          FROM snapshots GROUP BY account_id)
),
bought AS (SELECT account_id, spend, date_trunc('month', transaction_date)::DATE AS activity_month FROM purchases)
SELECT cohort_month, activity_month, date_diff('month', cohort_month, activity_month)::INTEGER AS months_on_book,
       cohort_accounts,
       count(DISTINCT account_id) AS active_accounts, active_accounts / cohort_accounts AS active_share,
       sum(spend) AS total_spend
FROM members JOIN bought USING (account_id) WHERE activity_month >= cohort_month
GROUP BY cohort_month, activity_month, cohort_accounts
