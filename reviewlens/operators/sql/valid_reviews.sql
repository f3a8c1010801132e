-- Usable cleaned rows.
SELECT CAST(count(*) FILTER (WHERE (reviewer_name IS NOT NULL AND country IS NOT NULL AND review_date IS NOT NULL AND coalesce(rating BETWEEN 1 AND 5, false) AND NOT length(trim(coalesce(review_text, ''), ' ')) = 0)) AS BIGINT) AS valid_count FROM clean_reviews
