WITH {{landed}},
running AS (
    SELECT *, sum(spend) OVER (PARTITION BY account_id, transaction_date ORDER BY load_date, _source_row_number)
              AS spend_so_far
    FROM purchases
)
SELECT r.account_id, r.transaction_date, r.transaction_id, r.load_date, r.spend_so_far, s.credit AS credit_limit
FROM running r ASOF JOIN snapshots s ON s.account_id = r.account_id AND r.transaction_date >= s.snapshot_date
WHERE s.credit > 0 AND 4 * r.spend_so_far > s.credit
QUALIFY row_number() OVER (PARTITION BY r.account_id, r.transaction_date ORDER BY r.load_date, r._source_row_number) = 1
