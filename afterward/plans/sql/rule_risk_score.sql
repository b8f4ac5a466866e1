SELECT
    admission_id,
    patient_id,
    row_number() OVER (PARTITION BY patient_id ORDER BY admission_date NULLS LAST, admission_id) - 1 AS stay_ordinal,
    least(
        0.40,
        0.12 + 0.02 * stay_ordinal
            + CASE WHEN age > 75 THEN 0.05 WHEN age > 65 THEN 0.03 ELSE 0 END
            + CASE insurance_type WHEN 'Medicaid' THEN 0.03 WHEN 'Uninsured' THEN 0.05 ELSE 0 END
            + CASE WHEN length_of_stay > 7 THEN 0.04 WHEN length_of_stay > 3 THEN 0.02 ELSE 0 END
    )::DOUBLE AS risk
FROM ${known_stays}
