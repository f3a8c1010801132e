-- Text length range and mean.
SELECT min(review_text_length) AS minimum, max(review_text_length) AS maximum, avg(review_text_length) AS average FROM clean_reviews
