-- Per profile: dated reviews and gaps between its consecutive reviews.
WITH d AS (
    SELECT profile_link, review_date,
        epoch_us(review_date) // 1000000
          - epoch_us(lag(review_date) OVER (PARTITION BY profile_link ORDER BY review_date)) // 1000000 AS gap
    FROM clean_reviews
    WHERE profile_link IS NOT NULL AND review_date IS NOT NULL
)
SELECT profile_link, CAST(count(*) AS BIGINT) AS reviews, min(review_date) AS first_review,
    max(review_date) AS last_review, CAST(min(gap) AS BIGINT) AS min_gap_seconds,
    CAST(max(gap) AS BIGINT) AS max_gap_seconds, avg(gap) AS avg_gap_seconds
FROM d GROUP BY profile_link
