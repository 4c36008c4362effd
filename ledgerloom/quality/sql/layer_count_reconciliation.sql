WITH {{landed}}
SELECT f.load_date, count(DISTINCT _source_row_number) AS bronze_rows, count(*) AS silver_rows,
       silver_rows - bronze_rows AS multiplied_rows, count(side) AS counted_rows,
       count(m.transaction_date) FILTER (side IS NULL) AS reported_rows,
       silver_rows - counted_rows - reported_rows AS lost_rows
FROM facts f LEFT JOIN daily_mart m ON m.transaction_date = f.transaction_date GROUP BY f.load_date
