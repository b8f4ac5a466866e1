SELECT
    medication_name,
    count(*) AS prescription_count,
    count(DISTINCT admission_id) AS unique_admissions,
    count(readmission_id) AS readmission_count,
    floor(10000 * readmission_count / unique_admissions + 0.5) / 100 AS readmission_rate
FROM medications JOIN ${registered_stays} USING (admission_id)
GROUP BY medication_name
HAVING unique_admissions >= 10
