-- Ten copies of every cleaned row.
SELECT reviewer_name, profile_link, country, review_count, review_date, rating, review_title, review_text, date_of_experience, review_year, review_month, review_text_length FROM clean_reviews, range(10) AS copies(k)
