-- Cleaned rows per country, largest first.
SELECT country, CAST(count(*) AS BIGINT) AS total_reviews FROM clean_reviews GROUP BY country ORDER BY total_reviews DESC, country NULLS LAST
