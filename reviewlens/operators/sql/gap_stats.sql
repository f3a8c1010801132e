-- Gap range and mean.
SELECT CAST(min(time_diff_seconds) AS BIGINT) AS minimum_seconds, CAST(max(time_diff_seconds) AS BIGINT) AS maximum_seconds,
    avg(time_diff_seconds) AS average_seconds FROM review_gaps
