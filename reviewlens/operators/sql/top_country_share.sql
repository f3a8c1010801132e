-- The largest country group and its share of all cleaned rows.
SELECT country, CAST(n AS BIGINT) AS total_reviews, n * 100.0 / sum(n) OVER () AS share
    FROM (SELECT country, count(*) AS n FROM clean_reviews GROUP BY country) AS g
    ORDER BY n DESC, country NULLS LAST LIMIT 1
