WITH {{landed}}
SELECT load_date, count(*) AS fact_rows, count(*) FILTER (_signed_amount IS NULL) AS null_signed_rows,
       count(*) FILTER (side IS NULL) AS unresolvable_rows, count(*) FILTER (side NOT IN ('DR', 'CR')) AS bad_side_rows,
       count(*) FILTER (side IN ('DR', 'CR') AND amount IS NULL) AS bad_amount_rows, null_signed_rows = 0 AS passed
FROM facts GROUP BY load_date
