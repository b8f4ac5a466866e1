SELECT
    'patients' AS table_name, count(*) AS total_records, count(*) - count(age) AS null_age,
    count(*) - count(gender) AS null_gender, count(*) - count(insurance_type) AS null_insurance, 0 AS null_dates
FROM patients
UNION ALL
SELECT 'admissions', count(*), count(*) - count(length_of_stay), 0, 0, count(*) - count(discharge_date - admission_date)
FROM admissions
UNION ALL
SELECT 'diagnoses', count(*), count(*) - count(icd_code), 0, 0, 0 FROM diagnoses
