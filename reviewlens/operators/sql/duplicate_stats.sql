-- Raw rows before and after removing exact repeats.
SELECT CAST(b AS BIGINT) AS records_before, CAST(a AS BIGINT) AS records_after,
    CAST(b - a AS BIGINT) AS duplicates_removed, CAST(a AS BIGINT) AS cleaned_count
FROM (SELECT (SELECT count(*) FROM review_rows) AS b, (SELECT count(*) FROM clean_reviews) AS a) AS t
