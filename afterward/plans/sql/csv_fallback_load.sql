SELECT
    * REPLACE (
        nullif(age, '') AS age, nullif(gender, '') AS gender, nullif(race, '') AS race,
        nullif(max_glu_serum, '') AS max_glu_serum, nullif(a1cresult, '') AS a1cresult,
        nullif(med_change, '') AS med_change, nullif(diabetesmed, '') AS diabetesmed,
        nullif(readmitted, '') AS readmitted
    ),
    CASE WHEN readmitted = '<30' THEN 1 ELSE 0 END AS readmitted_30_days
FROM raw_encounters
