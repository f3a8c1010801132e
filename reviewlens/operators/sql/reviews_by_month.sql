-- Dated cleaned rows per UTC month.
SELECT strftime(review_date, '%Y-%m') AS year_month, CAST(count(*) AS BIGINT) AS count FROM clean_reviews WHERE review_date IS NOT NULL GROUP BY 1 ORDER BY 1
