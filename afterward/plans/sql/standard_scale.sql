SELECT
    patient_id,
    (COLUMNS(* EXCLUDE (patient_id)) - avg(COLUMNS(* EXCLUDE (patient_id))) OVER ())
        / coalesce(nullif(stddev_pop(COLUMNS(* EXCLUDE (patient_id))) OVER (), 0), 1)
FROM (SELECT * EXCLUDE (gender, race, a1cresult, insulin, med_change, readmitted) FROM encounters)
