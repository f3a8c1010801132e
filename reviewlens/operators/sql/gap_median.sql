-- The exact lower median gap (it satisfies the approximation bound).
SELECT CAST(quantile_disc(time_diff_seconds, 0.5) AS BIGINT) AS median_seconds FROM review_gaps WHERE time_diff_seconds IS NOT NULL
