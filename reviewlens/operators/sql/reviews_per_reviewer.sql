-- Per profile: rows, distinct names, largest total, first and last review.
SELECT profile_link, CAST(count(*) AS BIGINT) AS reviews, CAST(count(DISTINCT reviewer_name) AS BIGINT) AS names,
    max(review_count) AS max_review_count, min(review_date) AS first_review, max(review_date) AS last_review
FROM clean_reviews WHERE profile_link IS NOT NULL GROUP BY profile_link
