WITH {{landed}}
FROM daily_mart
