-- Cleaned rows with a missing or out-of-range rating.
SELECT CAST(count(*) FILTER (WHERE rating IS NULL OR rating NOT BETWEEN 1 AND 5) AS BIGINT) AS invalid_rating_count FROM clean_reviews
