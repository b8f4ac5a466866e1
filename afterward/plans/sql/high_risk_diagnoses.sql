SELECT
    icd_code, diagnosis_description,
    count(*) AS diagnosis_count,
    count(readmission_id) AS readmission_count,
    floor(10000 * readmission_count / diagnosis_count + 0.5) / 100 AS readmission_rate
FROM diagnoses JOIN ${registered_stays} USING (admission_id)
GROUP BY icd_code, diagnosis_description
HAVING diagnosis_count >= 10
