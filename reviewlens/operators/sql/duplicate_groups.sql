-- Raw records occurring more than once, with copies and distinct exports.
SELECT reviewer_name, profile_link, country, review_count, review_date, rating, review_title, review_text, date_of_experience, CAST(count(*) AS BIGINT) AS copies, CAST(count(DISTINCT export_id) AS BIGINT) AS exports
FROM review_rows
GROUP BY ALL
HAVING count(*) >= 2
