-- Invalid cleaned rows with the checks they fail.
SELECT * FROM (
    SELECT reviewer_name, profile_link, country, review_count, review_date, rating, review_title, review_text, date_of_experience, review_year, review_month, review_text_length,
        reviewer_name IS NULL AS missing_name,
        country IS NULL AS missing_country,
        review_date IS NULL AS invalid_date,
        (rating IS NULL OR rating NOT BETWEEN 1 AND 5) AS invalid_rating,
        length(trim(coalesce(review_text, ''), ' ')) = 0 AS blank_text
    FROM clean_reviews
) AS flagged
WHERE missing_name OR missing_country OR invalid_date OR invalid_rating OR blank_text
