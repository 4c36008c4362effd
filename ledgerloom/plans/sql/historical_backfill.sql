WITH {{inbox}},
transactions AS (FROM inbox_transactions WHERE load_date BETWEEN '2025-03-13' AND '2025-03-24'),
accounts AS (FROM inbox_accounts WHERE load_date BETWEEN '2025-03-13' AND '2025-03-24'),
codes AS (SELECT *, DATE '0001-01-01' AS used_from, DATE '9999-12-31' AS used_to FROM inbox_codes),
{{terms}}
FROM weekly_mart
