WITH withdrawn AS (SELECT _run_id FROM bronze_transactions WHERE load_date = '2025-03-01'),
earlier AS (
    WITH {{landed}}
    SELECT m.account_id, m.week_start_date, m.closing_balance,
           count(*) FILTER (f._run_id IN (FROM withdrawn)) AS withdrawn_facts
    FROM weekly_mart m
    JOIN facts f ON f.account_id IS NOT DISTINCT FROM m.account_id
                AND f.week_start_date IS NOT DISTINCT FROM m.week_start_date AND f._is_resolvable
    GROUP BY 1, 2, 3
),
later AS (
    WITH transactions AS (FROM bronze_transactions WHERE _run_id NOT IN (FROM withdrawn)),
    accounts AS (FROM bronze_accounts WHERE _run_id NOT IN (FROM withdrawn)),
    codes AS (SELECT *, DATE '0001-01-01' AS used_from, DATE '9999-12-31' AS used_to FROM bronze_transaction_codes),
    {{terms}}
    FROM weekly_mart
)
SELECT e.account_id, e.week_start_date, l.* EXCLUDE (account_id, week_start_date, week_end_date), e.withdrawn_facts,
       CASE WHEN l.total_purchases IS NULL THEN 'DELETED'
            WHEN e.withdrawn_facts > 0 OR l.closing_balance IS DISTINCT FROM e.closing_balance THEN 'UPDATED'
            ELSE 'KEPT' END AS change
FROM earlier e
LEFT JOIN later l ON l.account_id IS NOT DISTINCT FROM e.account_id
                 AND l.week_start_date IS NOT DISTINCT FROM e.week_start_date
