WITH lost_stays AS (SELECT * FROM admissions ANTI JOIN patients USING (patient_id))
SELECT 'admissions' AS table_name, admission_id AS row_id, patient_id AS parent_id, 'no_patient' AS reason,
       1::BIGINT AS rows_removed
FROM lost_stays
UNION ALL
SELECT table_name, row_id, parent_id, 'no_stay', count(*)
FROM ${stay_links} ANTI JOIN admissions ON parent_id = admission_id GROUP BY ALL
UNION ALL
SELECT table_name, row_id, parent_id, 'stay_removed', count(*)
FROM ${stay_links} SEMI JOIN lost_stays ON parent_id = admission_id GROUP BY ALL
