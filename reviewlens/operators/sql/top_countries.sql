-- The ten largest country groups.
SELECT country, CAST(count(*) AS BIGINT) AS count FROM clean_reviews GROUP BY country ORDER BY count DESC, country NULLS LAST LIMIT 10
