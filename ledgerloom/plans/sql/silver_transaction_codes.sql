SELECT * EXCLUDE (_source_row_number)
       REPLACE (if(lower(affects_balance) IN ('true', 'false'), lower(affects_balance) = 'true', NULL)
                AS affects_balance)
FROM bronze_transaction_codes
