-- Silver and Gold from "transactions", "accounts" and "codes". A code applies to the loads from used_from to used_to.
readings AS (
    SELECT text,
           CASE WHEN regexp_full_match(text, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
                 AND isfinite(TRY_CAST(text AS DOUBLE)) THEN TRY_CAST(text AS DOUBLE) END AS number,
           CASE WHEN number IS NOT NULL AND text NOT ILIKE '%e%' THEN TRY_CAST(text AS DECIMAL(18, 4))
                ELSE TRY_CAST(printf('%.9f', number) AS DECIMAL(18, 4)) END AS money,
           TRY_CAST(round(number) AS INTEGER) AS whole,
           CASE WHEN regexp_full_match(text,
                ' *[0-9]{4}(-[0-9]{1,2}-|/[0-9]{1,2}/)[0-9]{1,2}([ T][0-9]{1,2}:[0-9][0-9].*)? *')
                 AND NOT starts_with(ltrim(text, ' '), '0000')
                THEN TRY_CAST(replace(regexp_extract(text, '[0-9/-]+'), '/', '-') AS DATE) END AS day
    FROM (SELECT unnest([transaction_date, amount]) AS text FROM transactions
          UNION
          SELECT unnest([credit_limit, current_balance, open_date, billing_cycle_start, billing_cycle_end])
          FROM accounts)
),
typed AS (
    SELECT t.* REPLACE (d.day AS transaction_date, a.number AS amount), a.money, t.amount AS amount_text
    FROM transactions t
    LEFT JOIN readings d ON d.text = t.transaction_date
    LEFT JOIN readings a ON a.text = t.amount
),
facts AS (
    SELECT t.*, c.transaction_type, c.debit_credit_indicator AS side,
           CASE side WHEN 'CR' THEN t.amount WHEN 'DR' THEN -t.amount END AS _signed_amount,
           CASE side WHEN 'CR' THEN t.money WHEN 'DR' THEN -t.money END::DECIMAL(38, 4) AS net,
           side IS NOT NULL AS _is_resolvable,
           lower(c.affects_balance) = 'true' AS billable,
           date_trunc('week', t.transaction_date)::DATE AS week_start_date
    FROM typed t
    LEFT JOIN codes c ON c.transaction_code = t.transaction_code AND t.load_date BETWEEN c.used_from AND c.used_to
),
postings AS (
    SELECT *, -net AS spend FROM facts WHERE account_id IS NOT NULL AND transaction_date IS NOT NULL AND net IS NOT NULL
),
purchases AS (FROM postings WHERE transaction_type = 'PURCHASE'),
ranked_accounts AS (
    SELECT *, row_number() OVER (PARTITION BY account_id, file_date
                                 ORDER BY _source_row_number DESC, _source_file DESC) AS place
    FROM (SELECT *, TRY_CAST(regexp_extract(_source_file, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AS DATE) AS file_date
          FROM accounts)
),
history AS (
    SELECT a.account_id, a.customer_name, a.account_status, l.number AS credit_limit, b.number AS current_balance,
           o.day AS open_date, s.whole AS billing_cycle_start, e.whole AS billing_cycle_end,
           a.file_date AS _record_valid_from, a._source_file, a._ingested_at, a._run_id,
           l.money::DECIMAL(38, 4) AS credit, b.money::DECIMAL(38, 4) AS balance
    FROM ranked_accounts a
    LEFT JOIN readings l ON l.text = a.credit_limit
    LEFT JOIN readings b ON b.text = a.current_balance
    LEFT JOIN readings o ON o.text = a.open_date
    LEFT JOIN readings s ON s.text = a.billing_cycle_start
    LEFT JOIN readings e ON e.text = a.billing_cycle_end
    WHERE a.place = 1
),
snapshots AS (
    SELECT *, _record_valid_from AS snapshot_date
    FROM history WHERE account_id IS NOT NULL AND _record_valid_from IS NOT NULL
),
daily_states AS (
    SELECT d.day, s.*
    FROM (SELECT account_id,
                 unnest(generate_series(first_day, (SELECT max(snapshot_date) FROM snapshots),
                                        INTERVAL 1 DAY))::DATE AS day
          FROM (SELECT account_id, min(snapshot_date) AS first_day FROM snapshots GROUP BY ALL)) d
    ASOF JOIN snapshots s ON s.account_id = d.account_id AND d.day >= s.snapshot_date
),
daily_mart AS (
    SELECT transaction_date,
           count(side) AS total_transactions,
           sum(net) AS total_signed_amount,
           if(transaction_date IS NULL, NULL, coalesce(array_to_string(
               [e.key || '=' || e.value
                FOR e IN list_sort(map_entries(histogram(transaction_type) FILTER (_is_resolvable)))], ','), '')
           ) AS transactions_by_type,
           count(side) FILTER (channel = 'ONLINE') AS online_transactions,
           count(side) FILTER (channel = 'IN_STORE') AS instore_transactions,
           count(transaction_date) FILTER (side IS NULL) AS unresolvable_count,
           min(transaction_date) OVER () AS _source_period_start,
           max(transaction_date) OVER () AS _source_period_end,
           max(load_date) AS last_load_date
    FROM facts GROUP BY transaction_date HAVING count(side) > 0
),
weekly_mart AS (
    SELECT w.*, s.current_balance AS closing_balance
    FROM (SELECT account_id, week_start_date, week_start_date + 6 AS week_end_date,
                 count(*) FILTER (transaction_type = 'PURCHASE') AS total_purchases,
                 avg(_signed_amount) FILTER (transaction_type = 'PURCHASE') AS avg_purchase_amount,
                 sum(if(transaction_type = 'PAYMENT', _signed_amount, 0)) AS total_payments,
                 sum(if(transaction_type = 'FEE', _signed_amount, 0)) AS total_fees,
                 sum(if(transaction_type = 'INTEREST', _signed_amount, 0)) AS total_interest
          FROM facts WHERE _is_resolvable GROUP BY ALL) w
    LEFT JOIN snapshots s ON s.account_id = w.account_id AND s.snapshot_date <= w.week_end_date
    QUALIFY row_number() OVER (PARTITION BY w.account_id, w.week_start_date ORDER BY s.snapshot_date DESC) = 1
)
