WITH {{landed}}
SELECT * EXCLUDE (last_load_date) FROM daily_mart
