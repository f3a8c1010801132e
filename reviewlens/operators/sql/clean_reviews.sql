-- The cleaned review table.
SELECT reviewer_name, profile_link, country, review_count, review_date, rating, review_title, review_text, date_of_experience, review_year, review_month, review_text_length FROM clean_reviews
