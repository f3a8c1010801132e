-- Per export: records, repeats within it and quality counts (repeats counted).
WITH parsed AS (
    SELECT r.export_id, c.*
    FROM review_rows AS r
    JOIN clean_reviews AS c
      ON r.reviewer_name IS NOT DISTINCT FROM c.reviewer_name
     AND r.profile_link IS NOT DISTINCT FROM c.profile_link
     AND r.country IS NOT DISTINCT FROM c.country
     AND r.review_count IS NOT DISTINCT FROM c.raw_review_count
     AND r.review_date IS NOT DISTINCT FROM c.raw_review_date
     AND r.rating IS NOT DISTINCT FROM c.raw_rating
     AND r.review_title IS NOT DISTINCT FROM c.review_title
     AND r.review_text IS NOT DISTINCT FROM c.review_text
     AND r.date_of_experience IS NOT DISTINCT FROM c.date_of_experience
)
SELECT CAST(export_id AS BIGINT) AS export_id,
    CAST(count(*) AS BIGINT) AS records,
    CAST(count(*) - count(DISTINCT (reviewer_name, profile_link, country, raw_review_count, raw_review_date, raw_rating, review_title, review_text, date_of_experience)) AS BIGINT) AS duplicate_records,
    CAST(count(*) FILTER (WHERE review_date IS NULL) AS BIGINT) AS invalid_dates,
    CAST(count(*) FILTER (WHERE rating IS NULL) AS BIGINT) AS invalid_ratings,
    CAST(count(*) FILTER (WHERE length(trim(coalesce(review_text, ''), ' ')) = 0) AS BIGINT) AS blank_texts,
    CAST(count(*) FILTER (WHERE (reviewer_name IS NOT NULL AND country IS NOT NULL AND review_date IS NOT NULL AND coalesce(rating BETWEEN 1 AND 5, false) AND NOT length(trim(coalesce(review_text, ''), ' ')) = 0)) AS BIGINT) AS valid_records
FROM parsed
GROUP BY export_id
