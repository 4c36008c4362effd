WITH {{landed}},
starts AS (
    SELECT account_id, customer_name, account_status, credit_limit, snapshot_date AS valid_from,
           row_number() OVER w AS place, count(*) OVER (PARTITION BY account_id) AS places
    FROM snapshots WINDOW w AS (PARTITION BY account_id ORDER BY snapshot_date)
    QUALIFY place = 1 OR customer_name IS DISTINCT FROM lag(customer_name) OVER w
         OR account_status IS DISTINCT FROM lag(account_status) OVER w
         OR credit_limit IS DISTINCT FROM lag(credit_limit) OVER w
)
SELECT account_id, (row_number() OVER w)::INTEGER AS version, customer_name, account_status, credit_limit, valid_from,
       lead(valid_from) OVER w - 1 AS valid_to, valid_to IS NULL AS is_current,
       coalesce(lead(place) OVER w, places + 1) - place AS snapshot_count
FROM starts WINDOW w AS (PARTITION BY account_id ORDER BY valid_from)
