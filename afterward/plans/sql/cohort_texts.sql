SELECT feature, value, readmitted_30_days AS label, count(DISTINCT value) OVER (PARTITION BY feature) AS unique_values
FROM ${analysis_cohort} UNPIVOT INCLUDE NULLS (value FOR feature IN (
    age, gender, race, max_glu_serum, a1cresult, med_change, diabetesmed
))
