-- Distinct non-NULL countries.
SELECT CAST(count(DISTINCT country) AS BIGINT) AS unique_countries FROM clean_reviews
