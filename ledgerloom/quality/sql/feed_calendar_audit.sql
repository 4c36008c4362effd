WITH {{landed}},
days AS (
    SELECT feed, feed_date, count(DISTINCT _source_file) AS files, count(*) AS n
    FROM (SELECT 'transactions' AS feed, load_date AS feed_date, _source_file FROM transactions
          UNION ALL
          SELECT 'accounts', file_date, _source_file FROM ranked_accounts WHERE file_date IS NOT NULL)
    GROUP BY ALL
),
calendar AS (
    SELECT feed, unnest(generate_series(min(feed_date), max(feed_date), INTERVAL 1 DAY))::DATE AS feed_date
    FROM days GROUP BY feed
)
SELECT *, CASE WHEN row_count = 0 THEN 'MISSING' WHEN row_count < usual_rows / 2 THEN 'THIN' ELSE 'OK' END AS status
FROM (SELECT c.feed, c.feed_date, coalesce(files, 0) AS file_count, coalesce(n, 0) AS row_count,
             (SELECT median(p.n) FROM days p
              WHERE p.feed = c.feed AND c.feed_date - p.feed_date BETWEEN 1 AND 14) AS usual_rows
      FROM calendar c LEFT JOIN days USING (feed, feed_date))
