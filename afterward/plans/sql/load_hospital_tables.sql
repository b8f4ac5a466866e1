WITH rejected AS (SELECT DISTINCT table_name, row_id, true AS is_rejected FROM ${row_constraint_violations})
SELECT
    table_name,
    count(*) AS rows_read,
    count(*) - count(DISTINCT row_id) AS rows_repeated,
    count(DISTINCT row_id) FILTER (is_rejected) AS rows_rejected,
    count(DISTINCT row_id) FILTER (is_rejected IS NULL) AS rows_loaded
FROM ${hospital_row_ids} LEFT JOIN rejected USING (table_name, row_id)
GROUP BY table_name
