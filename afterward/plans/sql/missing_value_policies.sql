WITH fields AS (SELECT * EXCLUDE (readmitted) FROM encounters)
SELECT 'drop' AS policy, *, NULL::VARCHAR AS missing_fields FROM fields WHERE COLUMNS(*) IS NOT NULL
UNION ALL
SELECT
    'impute',
    patient_id,
    coalesce(age, median(age) OVER ()),
    coalesce(gender, 'Unknown'),
    coalesce(time_in_hospital, median(time_in_hospital) OVER ()),
    coalesce(num_lab_procedures, median(num_lab_procedures) OVER ()),
    coalesce(num_medications, median(num_medications) OVER ()),
    coalesce(number_diagnoses, median(number_diagnoses) OVER ()),
    coalesce(num_procedures, median(num_procedures) OVER ()),
    coalesce(admission_type_id, median(admission_type_id) OVER ()),
    coalesce(discharge_disposition_id, median(discharge_disposition_id) OVER ()),
    coalesce(race, 'Unknown'),
    coalesce(a1cresult, 'Unknown'),
    coalesce(insulin, 'Unknown'),
    coalesce(med_change, 'Unknown'),
    NULL
FROM fields
UNION ALL
SELECT 'flag', *, concat_ws(
    ',',
    CASE WHEN age IS NULL THEN 'age' END,
    CASE WHEN gender IS NULL THEN 'gender' END,
    CASE WHEN time_in_hospital IS NULL THEN 'time_in_hospital' END,
    CASE WHEN num_lab_procedures IS NULL THEN 'num_lab_procedures' END,
    CASE WHEN num_medications IS NULL THEN 'num_medications' END,
    CASE WHEN number_diagnoses IS NULL THEN 'number_diagnoses' END,
    CASE WHEN num_procedures IS NULL THEN 'num_procedures' END,
    CASE WHEN admission_type_id IS NULL THEN 'admission_type_id' END,
    CASE WHEN discharge_disposition_id IS NULL THEN 'discharge_disposition_id' END,
    CASE WHEN race IS NULL THEN 'race' END,
    CASE WHEN a1cresult IS NULL THEN 'a1cresult' END,
    CASE WHEN insulin IS NULL THEN 'insulin' END,
    CASE WHEN med_change IS NULL THEN 'med_change' END
)
FROM fields
