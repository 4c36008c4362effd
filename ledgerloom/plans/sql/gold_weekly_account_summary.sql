WITH {{landed}}
FROM weekly_mart
