-- Raw records found in two or more exports, with the export that delivered them first.
SELECT r.reviewer_name, r.profile_link, r.country, r.review_count, r.review_date, r.rating, r.review_title, r.review_text, r.date_of_experience,
    CAST(count(DISTINCT r.export_id) AS BIGINT) AS exports,
    CAST(arg_min(r.export_id, (e.exported_at, r.export_id)) AS BIGINT) AS first_export_id
FROM review_rows AS r JOIN review_exports AS e ON r.export_id = e.export_id
GROUP BY r.reviewer_name, r.profile_link, r.country, r.review_count, r.review_date, r.rating, r.review_title, r.review_text, r.date_of_experience
HAVING count(DISTINCT r.export_id) >= 2
