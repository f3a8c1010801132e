-- Physical lines per export file.
SELECT CAST(export_id AS BIGINT) AS export_id, CAST(count(*) AS BIGINT) AS lines FROM (SELECT DISTINCT export_id, line_no FROM export_lines) AS l GROUP BY export_id
