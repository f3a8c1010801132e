-- The cleaned table read back from CSV: empty strings come back NULL.
SELECT nullif(reviewer_name, '') AS reviewer_name, nullif(profile_link, '') AS profile_link,
    nullif(country, '') AS country, review_count, review_date, rating,
    nullif(review_title, '') AS review_title, nullif(review_text, '') AS review_text,
    nullif(date_of_experience, '') AS date_of_experience, review_year, review_month, review_text_length
FROM clean_reviews
