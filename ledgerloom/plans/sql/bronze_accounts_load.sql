WITH {{inbox}}
SELECT * EXCLUDE (_ingested_at, _run_id) FROM inbox_accounts
