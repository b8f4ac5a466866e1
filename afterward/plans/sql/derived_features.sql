SELECT
    admission_id,
    0 AS admission_hour,
    coalesce(month(admission_date), 0)::INT AS admission_month,
    coalesce(quarter(admission_date), 0)::INT AS admission_quarter,
    coalesce(dayofyear(admission_date), 0)::INT AS admission_day_of_year,
    CASE WHEN age > 75 THEN 3 WHEN age > 65 THEN 2 WHEN age > 50 THEN 1 ELSE 0 END AS age_risk_score,
    (2 * comorbidity_score + 0.5 * diagnosis_count + 0.3 * abnormal_lab_count)::DOUBLE AS comorbidity_risk,
    coalesce(age::BIGINT * length_of_stay, 0) AS age_los_interaction,
    coalesce(comorbidity_score::BIGINT * length_of_stay, 0) AS comorbidity_los_interaction,
    coalesce(previous_admissions * age, 0) AS previous_admissions_age,
    coalesce(age_group || '_' || insurance_type, 'Unknown') AS age_insurance_combo,
    coalesce(admission_type || '_' || discharge_disposition, 'Unknown') AS admission_discharge_combo
FROM ${base_features} base
JOIN ${admission_history} history USING (admission_id)
JOIN ${diagnosis_features} conditions USING (admission_id)
JOIN ${lab_features} labs USING (admission_id)
