WITH {{landed}}
SELECT transaction_id, account_id, transaction_date, amount, transaction_code, transaction_type, merchant_name, channel,
       _signed_amount, _is_resolvable, _source_file, _ingested_at, _run_id, load_date
FROM facts
