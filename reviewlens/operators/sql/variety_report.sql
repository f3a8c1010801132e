-- One-row variety summary.
SELECT CAST(count(DISTINCT country) AS BIGINT) AS unique_countries, min(review_text_length) AS minimum,
    max(review_text_length) AS maximum, avg(review_text_length) AS average
FROM clean_reviews
