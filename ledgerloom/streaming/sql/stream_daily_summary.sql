WITH {{landed}}
SELECT * EXCLUDE (_source_period_start, _source_period_end, last_load_date) FROM daily_mart
