-- Cleaned rows with blank text (NULL, empty or only spaces).
SELECT CAST(count(*) FILTER (WHERE length(trim(coalesce(review_text, ''), ' ')) = 0) AS BIGINT) AS empty_text_count FROM clean_reviews
