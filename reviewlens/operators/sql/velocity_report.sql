-- One-row velocity summary.
SELECT CAST(count(*) AS BIGINT) AS dated_reviews,
    CAST(count(time_diff_seconds) AS BIGINT) AS gaps,
    CAST(min(time_diff_seconds) AS BIGINT) AS minimum_seconds,
    CAST(max(time_diff_seconds) AS BIGINT) AS maximum_seconds,
    avg(time_diff_seconds) AS average_seconds,
    CAST(quantile_disc(time_diff_seconds, 0.5) AS BIGINT) AS median_seconds,
    CAST(count(DISTINCT CAST(review_date AS DATE)) AS BIGINT) AS days,
    CAST(count(DISTINCT strftime(review_date, '%Y-%m')) AS BIGINT) AS months
FROM review_gaps
