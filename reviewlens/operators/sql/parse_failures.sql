-- Distinct raw rows whose count, date or rating text is present but does not parse.
SELECT * FROM (
    SELECT reviewer_name, profile_link, country, raw_review_count AS review_count,
        raw_review_date AS review_date, raw_rating AS rating, review_title, review_text,
        date_of_experience,
        raw_review_count IS NOT NULL AND review_count IS NULL AS bad_review_count,
        raw_review_date IS NOT NULL AND review_date IS NULL AS bad_review_date,
        raw_rating IS NOT NULL AND rating IS NULL AS bad_rating
    FROM clean_reviews
) AS flagged
WHERE bad_review_count OR bad_review_date OR bad_rating
