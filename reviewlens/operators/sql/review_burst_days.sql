-- Days whose count exceeds 3 x the median daily count of the 28 days before
-- (empty days count 0, a median below 1 counts as 1); only days with 28 days of history.
WITH by_day AS (
    SELECT CAST(review_date AS DATE) AS date, CAST(count(*) AS BIGINT) AS cnt
    FROM clean_reviews WHERE review_date IS NOT NULL GROUP BY 1
),
calendar AS (
    SELECT CAST(d AS DATE) AS date
    FROM (SELECT min(date) AS lo, max(date) AS hi FROM by_day) s,
         generate_series(CAST(s.lo AS TIMESTAMP), CAST(s.hi AS TIMESTAMP), INTERVAL 1 DAY) t(d)
    WHERE s.lo IS NOT NULL
),
days AS (
    SELECT c.date, coalesce(b.cnt, 0) AS cnt FROM calendar c LEFT JOIN by_day b USING (date)
),
judged AS (
    SELECT date, cnt,
        quantile_cont(cnt, 0.5) OVER w AS trailing_median,
        count(*) OVER w AS history
    FROM days
    WINDOW w AS (ORDER BY date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
)
SELECT date, cnt AS count, trailing_median, cnt / greatest(trailing_median, 1.0) AS ratio
FROM judged WHERE history = 28 AND cnt > 3 * greatest(trailing_median, 1.0)
ORDER BY date
