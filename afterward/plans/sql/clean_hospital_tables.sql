WITH stays AS ${clean_admissions},
labs AS ${clean_lab_results},
firsts AS ${dedup_clinical_records},
orphans AS (
    SELECT * FROM ${remove_orphans}
    WHERE table_name IN ('admissions', 'readmissions')
       OR (table_name = 'lab_results' AND row_id IN (SELECT lab_id FROM labs))
       OR (table_name, row_id) IN (SELECT (table_name, row_id) FROM firsts)
),
names (table_name, short_name) AS (
    VALUES ('admissions', 'admissions'), ('diagnoses', 'diagnoses'), ('lab_results', 'labs'),
           ('medications', 'medications'), ('stay_procedures', 'procedures'), ('readmissions', 'readmissions')
),
counters (operation, metric, total) AS (
    SELECT 'patient_cleaning', 'patients_processed', count(*) FROM patients
    WHERE (age BETWEEN 0 AND 120 AND gender IN ('M', 'F') AND insurance_type IS NOT NULL) IS NOT TRUE
    UNION ALL
    SELECT 'patient_cleaning', 'age_outliers_fixed', count(*) FROM patients
    WHERE age NOT BETWEEN 0 AND 120 AND EXISTS (FROM patients WHERE age BETWEEN 18 AND 100)
    UNION ALL
    SELECT 'patient_cleaning', 'missing_values_fixed', 2 * count(*) - count(gender) - count(insurance_type)
    FROM patients
    UNION ALL
    SELECT 'admission_cleaning', unnest(['admissions_processed', 'los_issues_fixed']), count(*)
    FROM stays WHERE had_issue
    UNION ALL
    SELECT 'admission_cleaning', 'date_issues_fixed', count(*) FROM stays WHERE dates_swapped
    UNION ALL
    SELECT 'lab_cleaning', unnest(['labs_processed', 'outliers_removed']), count(*) - (SELECT count(*) FROM labs)
    FROM lab_results
    UNION ALL
    SELECT 'lab_cleaning', 'abnormal_flags_fixed', count(*) FROM labs WHERE flag_fixed
    UNION ALL
    SELECT 'duplicate_removal', 'duplicate_' || short_name || '_removed', sum(duplicates_removed)
    FROM names LEFT JOIN firsts USING (table_name)
    WHERE short_name IN ('diagnoses', 'medications', 'procedures') GROUP BY short_name
    UNION ALL
    SELECT 'integrity_validation', 'orphaned_' || short_name || '_removed', sum(rows_removed)
    FROM names LEFT JOIN orphans USING (table_name) GROUP BY short_name
)
SELECT operation, metric, coalesce(total, 0)::BIGINT AS count FROM counters
