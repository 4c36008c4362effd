WITH {{landed}}
SELECT transaction_date, load_date, (row_number() OVER w)::INTEGER AS version, count(*) AS added_transactions,
       sum(net) AS added_amount, (sum(count(*)) OVER w)::BIGINT AS total_transactions,
       sum(sum(net)) OVER w AS total_signed_amount, lead(load_date) OVER w AS superseded_on
FROM facts WHERE _is_resolvable AND transaction_date IS NOT NULL GROUP BY transaction_date, load_date
WINDOW w AS (PARTITION BY transaction_date ORDER BY load_date)
