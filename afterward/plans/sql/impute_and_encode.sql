SELECT
    patient_id,
    (dense_rank() OVER (ORDER BY coalesce(age, 'Unknown')) - 1)::INT AS age,
    (dense_rank() OVER (ORDER BY coalesce(gender, 'Unknown')) - 1)::INT AS gender,
    (dense_rank() OVER (ORDER BY coalesce(race, 'Unknown')) - 1)::INT AS race,
    coalesce(admission_type_id, median(admission_type_id) OVER ()) AS admission_type_id,
    coalesce(discharge_disposition_id, median(discharge_disposition_id) OVER ()) AS discharge_disposition_id,
    coalesce(admission_source_id, median(admission_source_id) OVER ()) AS admission_source_id,
    coalesce(length_of_stay, median(length_of_stay) OVER ()) AS length_of_stay,
    coalesce(num_lab_procedures, median(num_lab_procedures) OVER ()) AS num_lab_procedures,
    coalesce(num_procedures, median(num_procedures) OVER ()) AS num_procedures,
    coalesce(num_medications, median(num_medications) OVER ()) AS num_medications,
    coalesce(number_outpatient, median(number_outpatient) OVER ()) AS number_outpatient,
    coalesce(number_emergency, median(number_emergency) OVER ()) AS number_emergency,
    coalesce(number_inpatient, median(number_inpatient) OVER ()) AS number_inpatient,
    coalesce(num_diagnoses, median(num_diagnoses) OVER ()) AS num_diagnoses,
    (dense_rank() OVER (ORDER BY coalesce(max_glu_serum, 'Unknown')) - 1)::INT AS max_glu_serum,
    (dense_rank() OVER (ORDER BY coalesce(a1cresult, 'Unknown')) - 1)::INT AS a1cresult,
    (dense_rank() OVER (ORDER BY coalesce(med_change, 'Unknown')) - 1)::INT AS med_change,
    (dense_rank() OVER (ORDER BY coalesce(diabetesmed, 'Unknown')) - 1)::INT AS diabetesmed,
    readmitted_30_days
FROM ${analysis_cohort}
