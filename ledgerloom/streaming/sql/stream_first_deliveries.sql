SELECT load_date, _source_row_number,
       transaction_id, account_id, transaction_date, amount, transaction_code, merchant_name, channel
FROM bronze_transactions t
WHERE NOT EXISTS (
    FROM bronze_transactions e
    WHERE e.transaction_id = t.transaction_id AND e.transaction_id <> '' AND t.load_date - e.load_date BETWEEN 0 AND 30
      AND (e.load_date < t.load_date OR e._source_row_number < t._source_row_number)
)
