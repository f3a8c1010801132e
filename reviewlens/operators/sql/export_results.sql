-- Data rows of each exported result set.
SELECT * FROM (VALUES
    ('processed_reviews', (SELECT count(*) FROM clean_reviews)),
    ('reviews_by_country', (SELECT count(*) FROM (SELECT DISTINCT country FROM clean_reviews) AS t)),
    ('reviews_by_time', (SELECT count(DISTINCT CAST(review_date AS DATE)) FROM clean_reviews)),
    ('velocity_analysis', (SELECT count(*) FROM review_gaps)),
    ('rating_distribution', (SELECT count(*) FROM (SELECT DISTINCT rating FROM clean_reviews) AS t)),
    ('reviews_by_country_sql', (SELECT count(*) FROM (SELECT DISTINCT country FROM clean_reviews) AS t)),
    ('reviews_by_time_sql', (SELECT count(*) FROM (SELECT DISTINCT review_year, review_month FROM clean_reviews) AS t)),
    ('top_reviewers', (SELECT least(count(*), 10) FROM clean_reviews)),
    ('rating_statistics', 1),
    ('performance_results', 4)
) AS t(result_set, rows)
