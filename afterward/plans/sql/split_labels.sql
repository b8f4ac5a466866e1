SELECT
    admission_id,
    admission_date,
    (readmission_id IS NOT NULL)::INT AS readmission_30_day,
    days_between AS days_to_readmission,
    row_number() OVER (ORDER BY admission_date DESC NULLS FIRST, admission_id DESC, readmission_id DESC) AS from_end,
    CASE
        WHEN from_end <= count(*) OVER () // 5 THEN 'test'
        WHEN from_end <= count(*) OVER () // 5 * 2 THEN 'validation'
        ELSE 'train'
    END AS split
FROM ${registered_stays} SEMI JOIN patients USING (patient_id)
