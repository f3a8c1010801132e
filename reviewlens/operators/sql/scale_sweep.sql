-- Rows of each replicated copy.
SELECT concat(k, 'x') AS scale, CAST(k * (SELECT count(*) FROM clean_reviews) AS BIGINT) AS records, true AS synthetic
FROM (VALUES (1), (2), (5), (10)) AS s(k)
