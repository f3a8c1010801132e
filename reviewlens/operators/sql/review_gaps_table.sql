-- Every dated cleaned row with its predecessor in global time order; ties are
-- ordered by the other cleaned columns, ascending, NULL first.
SELECT
    reviewer_name, profile_link, country, review_count, review_date, rating, review_title, review_text, date_of_experience, review_year, review_month, review_text_length,
    previous_review_date,
    epoch_us(review_date) // 1000000 - epoch_us(previous_review_date) // 1000000 AS time_diff_seconds
FROM (
    SELECT
        reviewer_name, profile_link, country, review_count, review_date, rating, review_title, review_text, date_of_experience, review_year, review_month, review_text_length,
        lag(review_date) OVER (
            ORDER BY review_date, reviewer_name NULLS FIRST, profile_link NULLS FIRST,
                country NULLS FIRST, review_count NULLS FIRST, rating NULLS FIRST,
                review_title NULLS FIRST, review_text NULLS FIRST, date_of_experience NULLS FIRST,
                review_year NULLS FIRST, review_month NULLS FIRST, review_text_length NULLS FIRST
        ) AS previous_review_date
    FROM clean_reviews
    WHERE review_date IS NOT NULL
) AS ordered
