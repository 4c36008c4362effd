WITH {{landed}}
SELECT w.*, s.snapshot_date AS balance_date, s._source_file AS balance_source_file, s._run_id AS balance_run_id
FROM (SELECT account_id, week_start_date, count(*) AS fact_rows, count(DISTINCT _source_file) AS source_files,
             count(DISTINCT _run_id) AS source_runs, min(_source_file) AS first_source_file,
             max(_source_file) AS last_source_file, max(_ingested_at) AS last_ingested_at
      FROM facts WHERE _is_resolvable GROUP BY ALL) w
LEFT JOIN snapshots s ON s.account_id = w.account_id AND s.snapshot_date <= w.week_start_date + 6
QUALIFY row_number() OVER (PARTITION BY w.account_id, w.week_start_date ORDER BY s.snapshot_date DESC) = 1
