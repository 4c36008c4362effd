WITH {{landed}}
SELECT *, invalid_rows = 0 AS passed
FROM (SELECT 'silver_accounts' AS table_name, count(*) AS rows_read, count(*) FILTER (place = 1) AS rows_written,
             0::BIGINT AS invalid_rows
      FROM ranked_accounts
      UNION ALL
      SELECT 'silver_transaction_codes', count(*), count(*),
             count(*) FILTER (debit_credit_indicator NOT IN ('DR', 'CR'))
      FROM codes)
