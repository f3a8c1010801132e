-- The cleaned review table: distinct raw rows of review_rows, parsed.  The raw
-- count, date and rating texts ride along as raw_* columns for the parse checks.
WITH distinct_raw AS (
    SELECT DISTINCT
        reviewer_name, profile_link, country, review_count, review_date,
        rating, review_title, review_text, date_of_experience
    FROM review_rows
),
date_parts AS (
    SELECT
        *,
        regexp_extract(
            review_date,
            '^(\d{4})(?:-(\d{2})(?:-(\d{2})(?:T(\d{2}):(\d{2})(?::(\d{2})(?:\.(\d+))?)?)?)?)?(Z|[+-](?:0\d|1[0-8]):[0-5]\d)?$',
            ['y', 'mo', 'd', 'h', 'mi', 's', 'f', 'z']
        ) AS g,
        regexp_full_match(
            coalesce(review_date, ''),
            '(\d{4})(?:-(\d{2})(?:-(\d{2})(?:T(\d{2}):(\d{2})(?::(\d{2})(?:\.(\d+))?)?)?)?)?(Z|[+-](?:0\d|1[0-8]):[0-5]\d)?'
        ) AS date_ok
    FROM distinct_raw
),
date_values AS (
    SELECT
        *,
        TRY_CAST(concat(g.y, '-', coalesce(nullif(g.mo, ''), '01'), '-', coalesce(nullif(g.d, ''), '01')) AS DATE) AS day,
        coalesce(TRY_CAST(nullif(g.h, '') AS BIGINT), 0) AS hh,
        coalesce(TRY_CAST(nullif(g.mi, '') AS BIGINT), 0) AS mi,
        coalesce(TRY_CAST(nullif(g.s, '') AS BIGINT), 0) AS ss,
        TRY_CAST(rpad(left(g.f, 6), 6, '0') AS BIGINT) AS us,
        CASE
            WHEN g.z IN ('', 'Z') THEN 0
            ELSE (CASE WHEN left(g.z, 1) = '-' THEN -1 ELSE 1 END)
                 * (CAST(substr(g.z, 2, 2) AS BIGINT) * 60 + CAST(substr(g.z, 5, 2) AS BIGINT))
        END AS offset_minutes
    FROM date_parts
),
parsed AS (
    SELECT
        *,
        CASE
            WHEN date_ok AND day IS NOT NULL AND hh < 24 AND mi < 60 AND ss < 60
            THEN make_timestamp(
                epoch_us(CAST(day AS TIMESTAMP)) + hh * 3600000000 + mi * 60000000 + ss * 1000000
                + coalesce(us, 0) - offset_minutes * 60000000
            )
        END AS ts
    FROM date_values
)
SELECT
    reviewer_name,
    profile_link,
    country,
    TRY_CAST(replace(regexp_extract(review_count, '(\d[\d,]*)', 1), ',', '') AS INTEGER) AS review_count,
    ts AS review_date,
    CAST(nullif(regexp_extract(rating, '([1-5])', 1), '') AS INTEGER) AS rating,
    review_title,
    review_text,
    date_of_experience,
    CAST(year(ts) AS INTEGER) AS review_year,
    CAST(month(ts) AS INTEGER) AS review_month,
    CAST(length(coalesce(review_text, '')) AS INTEGER) AS review_text_length,
    review_count AS raw_review_count,
    review_date AS raw_review_date,
    rating AS raw_rating
FROM parsed
