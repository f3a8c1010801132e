-- The global gap table.
SELECT reviewer_name, profile_link, country, review_count, review_date, rating, review_title, review_text, date_of_experience, review_year, review_month, review_text_length, previous_review_date, CAST(time_diff_seconds AS BIGINT) AS time_diff_seconds FROM review_gaps
