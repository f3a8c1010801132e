-- Cleaned rows without a parsed review date.
SELECT CAST(count(*) FILTER (WHERE review_date IS NULL) AS BIGINT) AS invalid_date_count FROM clean_reviews
