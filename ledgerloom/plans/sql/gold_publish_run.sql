WITH {{landed}}
SELECT model, 'GOLD' AS layer, 'SUCCESS' AS status, records_written, '' AS error_message
FROM (SELECT 'gold_daily_summary' AS model, count(*) AS records_written FROM daily_mart
      UNION ALL
      SELECT 'gold_weekly_account_summary', count(*) FROM weekly_mart)
