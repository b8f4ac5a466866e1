WITH RECURSIVE stays AS (
    SELECT * FROM admissions WHERE patient_id IS NOT NULL AND admission_date <= discharge_date
), links AS (
    SELECT stay.admission_id AS source, later.admission_id AS target
    FROM stays stay JOIN stays later USING (patient_id)
    WHERE later.admission_date - stay.discharge_date BETWEEN 1 AND 30
    QUALIFY row_number() OVER (PARTITION BY source ORDER BY later.admission_date, target) = 1
), walks (origin, reached, steps) AS (
    SELECT admission_id, admission_id, 0 FROM stays
    UNION ALL
    SELECT origin, target, steps + 1 FROM walks JOIN links ON source = reached
)
SELECT
    origin AS admission_id, stay.patient_id, steps AS returns_ahead, reached AS last_admission_id,
    (final.discharge_date - stay.admission_date)::INT AS chain_days
FROM walks
JOIN stays stay ON stay.admission_id = origin
JOIN stays final ON final.admission_id = reached
WHERE reached NOT IN (SELECT source FROM links)
