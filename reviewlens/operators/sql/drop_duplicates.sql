-- Distinct raw rows (NULL equals NULL).
SELECT DISTINCT reviewer_name, profile_link, country, review_count, review_date, rating, review_title, review_text, date_of_experience FROM review_rows
