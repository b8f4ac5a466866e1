WITH scored AS (
    SELECT
        patient_id,
        0.03 * (age::BIGINT - 50) + 0.1 * (time_in_hospital::BIGINT - 5) + 0.02 * (num_lab_procedures::BIGINT - 40)
            + 0.05 * (num_medications::BIGINT - 15) + 0.1 * (number_diagnoses::BIGINT - 4)
            + if(gender = 'Male', 0.1, 0) AS score,
        0.1 + 0.1 * score AS unbounded
    FROM encounters
)
SELECT
    patient_id,
    score::DOUBLE AS risk_score,
    (CASE WHEN unbounded < 0.05 THEN 0.05 WHEN unbounded > 0.9 THEN 0.9 ELSE unbounded END)::DOUBLE AS probability
FROM scored
