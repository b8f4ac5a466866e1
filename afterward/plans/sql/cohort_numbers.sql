SELECT
    feature,
    value::DOUBLE AS value,
    coalesce(value, median(value) OVER same_feature) AS imputed,
    readmitted_30_days AS label,
    count(DISTINCT value) OVER same_feature AS unique_values
FROM ${analysis_cohort} UNPIVOT INCLUDE NULLS (value FOR feature IN (
    admission_type_id, discharge_disposition_id, admission_source_id, length_of_stay, num_lab_procedures,
    num_procedures, num_medications, number_outpatient, number_emergency, number_inpatient, num_diagnoses
))
WINDOW same_feature AS (PARTITION BY feature)
