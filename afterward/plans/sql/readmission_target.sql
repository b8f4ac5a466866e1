SELECT admission_id, (readmission_id IS NOT NULL)::INT AS readmission_30_day, days_between AS days_to_readmission
FROM ${registered_stays}
