SELECT
    * RENAME (time_in_hospital AS length_of_stay, number_diagnoses AS num_diagnoses),
    ((readmitted IN ('<30', 'YES')) IS TRUE)::INT AS readmitted_30_days
FROM raw_encounters
WHERE age <> '[0-10)'
