-- Per export, records dated before the window it asked for.
WITH parsed AS (
    SELECT r.export_id, c.review_date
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
SELECT CAST(p.export_id AS BIGINT) AS export_id, CAST(count(*) AS BIGINT) AS late_records,
    min(p.review_date) AS earliest_review_date
FROM parsed AS p JOIN review_exports AS e ON p.export_id = e.export_id
WHERE e.window_start IS NOT NULL AND p.review_date < e.window_start
GROUP BY p.export_id
