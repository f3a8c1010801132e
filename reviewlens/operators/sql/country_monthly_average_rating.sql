-- Per country (NULL kept) and month of dated rows: reviews, rated reviews and mean rating.
SELECT country, review_year AS year, review_month AS month, CAST(count(*) AS BIGINT) AS reviews,
    CAST(count(rating) AS BIGINT) AS rated_reviews, avg(rating) AS average_rating
FROM clean_reviews WHERE review_date IS NOT NULL
GROUP BY country, review_year, review_month ORDER BY country NULLS FIRST, year, month
