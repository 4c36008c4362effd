-- Without the numbers and sizes of files, which depend on how the rows were written.
WITH {{landed}}
SELECT load_date, count(DISTINCT _source_row_number & 3)::INTEGER AS batches, count(*) AS fact_rows,
       sum(net) AS total_signed_amount
FROM facts GROUP BY load_date
