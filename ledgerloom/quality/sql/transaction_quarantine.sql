WITH {{landed}},
judged AS (
    SELECT load_date, _source_row_number,
           concat_ws(',',
               if(bool_or(coalesce(account_id, '') = ''), 'NO_ACCOUNT', NULL),
               if(count(transaction_date) = 0, 'BAD_DATE', NULL),
               if(count(amount) = 0, 'BAD_AMOUNT', NULL),
               if(count(side) = 0, 'UNRESOLVABLE', NULL),
               if(bool_or(side NOT IN ('DR', 'CR')), 'BAD_SIDE', NULL)) AS reasons
    FROM facts GROUP BY ALL
)
SELECT load_date, _source_row_number, transaction_id, account_id, transaction_date, amount, transaction_code,
       merchant_name, channel, _source_file, reasons
FROM transactions JOIN judged USING (load_date, _source_row_number) WHERE reasons <> ''
