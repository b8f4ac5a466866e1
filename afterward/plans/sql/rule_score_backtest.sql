WITH outcomes AS (
    SELECT
        date_trunc('month', discharge_date)::DATE AS discharge_month,
        risk,
        EXISTS (FROM readmissions WHERE original_admission_id = admissions.admission_id) AS positive
    FROM ${rule_risk_score} JOIN admissions USING (admission_id)
    WHERE discharge_date IS NOT NULL
), pairs AS (
    SELECT discharge_month, avg((sign(hit.risk - miss.risk) + 1) / 2) AS auc
    FROM outcomes hit JOIN outcomes miss USING (discharge_month)
    WHERE hit.positive AND NOT miss.positive
    GROUP BY discharge_month
)
SELECT
    discharge_month, count(*) AS stays, count(*) FILTER (positive) AS positives, avg(risk) AS mean_risk,
    positives / stays AS observed_rate, auc
FROM outcomes LEFT JOIN pairs USING (discharge_month)
GROUP BY discharge_month, auc
