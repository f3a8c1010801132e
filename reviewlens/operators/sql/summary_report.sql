-- One-row headline summary of a run.
WITH v AS (
WITH raw AS (
    SELECT count(*) AS raw_count,
        count(*) FILTER (WHERE reviewer_name IS NULL) AS n_reviewer_name,
        count(*) FILTER (WHERE profile_link IS NULL) AS n_profile_link,
        count(*) FILTER (WHERE country IS NULL) AS n_country,
        count(*) FILTER (WHERE review_count IS NULL) AS n_review_count,
        count(*) FILTER (WHERE review_date IS NULL) AS n_review_date,
        count(*) FILTER (WHERE rating IS NULL) AS n_rating,
        count(*) FILTER (WHERE review_title IS NULL) AS n_review_title,
        count(*) FILTER (WHERE review_text IS NULL) AS n_review_text,
        count(*) FILTER (WHERE date_of_experience IS NULL) AS n_date_of_experience
    FROM review_rows
),
cl AS (
    SELECT count(*) AS cleaned_count,
        count(*) FILTER (WHERE rating IS NULL OR rating NOT BETWEEN 1 AND 5) AS invalid_rating_count,
        count(*) FILTER (WHERE review_date IS NULL) AS invalid_date_count,
        count(*) FILTER (WHERE length(trim(coalesce(review_text, ''), ' ')) = 0) AS empty_text_count,
        count(*) FILTER (WHERE (reviewer_name IS NOT NULL AND country IS NOT NULL AND review_date IS NOT NULL AND coalesce(rating BETWEEN 1 AND 5, false) AND NOT length(trim(coalesce(review_text, ''), ' ')) = 0)) AS valid_count
    FROM clean_reviews
)
SELECT CAST(raw_count AS BIGINT) AS raw_count, CAST(cleaned_count AS BIGINT) AS cleaned_count,
    CAST(raw_count - cleaned_count AS BIGINT) AS duplicate_count,
    CASE WHEN raw_count > 0 THEN (raw_count - cleaned_count) * 100.0 / raw_count END AS duplicate_rate,
    MAP(['reviewer_name', 'profile_link', 'country', 'review_count', 'review_date', 'rating', 'review_title', 'review_text', 'date_of_experience'],
        [CAST(n_reviewer_name AS BIGINT), CAST(n_profile_link AS BIGINT), CAST(n_country AS BIGINT), CAST(n_review_count AS BIGINT), CAST(n_review_date AS BIGINT), CAST(n_rating AS BIGINT), CAST(n_review_title AS BIGINT), CAST(n_review_text AS BIGINT), CAST(n_date_of_experience AS BIGINT)]) AS null_counts,
    CAST(invalid_rating_count AS BIGINT) AS invalid_rating_count,
    CAST(invalid_date_count AS BIGINT) AS invalid_date_count,
    CAST(empty_text_count AS BIGINT) AS empty_text_count,
    CAST(valid_count AS BIGINT) AS valid_count,
    CASE WHEN cleaned_count > 0 THEN valid_count * 100.0 / cleaned_count END AS valid_rate
FROM raw, cl
),
cs AS (
    SELECT CAST(count(DISTINCT country) AS BIGINT) AS unique_countries,
        avg(review_text_length) AS average_text_length, avg(rating) AS average_rating
    FROM clean_reviews
),
gs AS (
    SELECT avg(time_diff_seconds) / 3600.0 AS average_gap_hours,
        quantile_disc(time_diff_seconds, 0.5) / 3600.0 AS median_gap_hours,
        max(time_diff_seconds) / 86400.0 AS maximum_gap_days
    FROM review_gaps
),
tc AS (
    SELECT country, CAST(n AS BIGINT) AS total_reviews, n * 100.0 / sum(n) OVER () AS share
    FROM (SELECT country, count(*) AS n FROM clean_reviews GROUP BY country) AS g
    ORDER BY n DESC, country NULLS LAST LIMIT 1
),
tr AS (
    SELECT reviewer_name, review_count FROM clean_reviews
    ORDER BY review_count DESC NULLS LAST, reviewer_name NULLS LAST LIMIT 1
)
SELECT v.raw_count, CAST(9 AS INTEGER) AS columns, v.cleaned_count, v.duplicate_count, v.duplicate_rate,
    v.valid_count, v.valid_rate, cs.unique_countries, cs.average_text_length,
    gs.average_gap_hours, gs.median_gap_hours, gs.maximum_gap_days, cs.average_rating,
    tc.country AS top_country, tc.share AS top_country_share,
    tr.reviewer_name AS top_reviewer_name, tr.review_count AS top_reviewer_count
FROM v CROSS JOIN cs CROSS JOIN gs LEFT JOIN tc ON true LEFT JOIN tr ON true
