WITH checked AS (
    SELECT
        *,
        discharge_date - admission_date AS days,
        coalesce(days < 0, false) AS dates_swapped,
        coalesce(days < 0 OR length_of_stay < 1 OR length_of_stay <> days, false) AS had_issue
    FROM admissions
)
SELECT
    admission_id,
    patient_id,
    if(dates_swapped, discharge_date, admission_date) AS admission_date,
    if(dates_swapped, admission_date, discharge_date) AS discharge_date,
    if(had_issue, if(days < 1, 1, days), length_of_stay)::INT AS length_of_stay,
    admission_type,
    discharge_disposition,
    had_issue,
    dates_swapped
FROM checked
