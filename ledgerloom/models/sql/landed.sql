-- The Bronze tables as they are, with one code list for all load dates.
transactions AS (FROM bronze_transactions),
accounts AS (FROM bronze_accounts),
codes AS (SELECT *, DATE '0001-01-01' AS used_from, DATE '9999-12-31' AS used_to FROM bronze_transaction_codes),
{{terms}}
