-- Cleaned rows per year and month, undated rows as (NULL, NULL).
SELECT review_year AS year, review_month AS month, CAST(count(*) AS BIGINT) AS total_reviews FROM clean_reviews GROUP BY review_year, review_month ORDER BY year NULLS FIRST, month NULLS FIRST
