WITH {{landed}}
SELECT transaction_id, account_id, transaction_date, amount, transaction_code, load_date,
       min(load_date) OVER same_id AS first_load_date, count(*) OVER same_id AS deliveries,
       count(DISTINCT coalesce('=' || amount_text, 'null')) OVER same_id > 1 AS amount_changed
FROM typed WHERE transaction_id <> ''
WINDOW same_id AS (PARTITION BY transaction_id)
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY load_date DESC, _source_row_number DESC) = 1
