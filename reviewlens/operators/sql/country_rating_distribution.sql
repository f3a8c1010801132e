-- Cleaned rows per (country, rating).
SELECT country, rating, CAST(count(*) AS BIGINT) AS total_reviews FROM clean_reviews GROUP BY country, rating
