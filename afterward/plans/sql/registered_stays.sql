-- Each stay once per register row that names it, or once if none does.
SELECT admissions.*, readmission_id, readmission_date, days_between
FROM admissions LEFT JOIN readmissions ON original_admission_id = admission_id
