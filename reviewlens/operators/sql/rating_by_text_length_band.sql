-- Reviews per text length band (0, 1-99, 100-499, 500+ characters) and rating.
SELECT
    CASE WHEN review_text_length < 1 THEN '0' WHEN review_text_length < 100 THEN '1-99'
         WHEN review_text_length < 500 THEN '100-499' ELSE '500+' END AS length_band,
    CASE WHEN review_text_length >= 500 THEN 500 WHEN review_text_length >= 100 THEN 100
         WHEN review_text_length >= 1 THEN 1 ELSE 0 END AS min_length,
    rating, CAST(count(*) AS BIGINT) AS reviews
FROM clean_reviews GROUP BY ALL ORDER BY min_length, rating NULLS FIRST
