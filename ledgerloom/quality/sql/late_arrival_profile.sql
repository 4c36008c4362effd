WITH {{landed}},
lags AS (
    SELECT load_date, (load_date - transaction_date)::INTEGER AS lag,
           count(transaction_date) OVER (PARTITION BY load_date ORDER BY transaction_date DESC) AS up_to,
           count(transaction_date) OVER (PARTITION BY load_date) AS dated
    FROM typed
)
SELECT load_date, count(*) FILTER (lag IS NULL) AS undated_rows, count(*) FILTER (lag < 0) AS early_rows,
       count(*) FILTER (lag = 0) AS on_time_rows, count(*) FILTER (lag > 0) AS late_rows,
       count(DISTINCT lag) FILTER (lag > 0) AS past_dates_touched,
       min(lag) FILTER (up_to >= 0.99 * dated) AS p99_lag_days, max(lag) AS max_lag_days
FROM lags GROUP BY ALL
