WITH cells AS (
    SELECT * FROM ${category_crosstab} UNPIVOT (observed FOR label IN (count_no_readmit, count_readmit))
    QUALIFY sum(observed) OVER (PARTITION BY feature, label) > 0
), expectations AS (
    SELECT
        feature,
        observed,
        sum(observed) OVER (PARTITION BY feature, category) * sum(observed) OVER (PARTITION BY feature, label)
            / sum(observed) OVER whole AS expected,
        ((count(DISTINCT category) OVER whole - 1) * (count(DISTINCT label) OVER whole - 1))::INT AS dof
    FROM cells
    WINDOW whole AS (PARTITION BY feature)
)
SELECT
    feature,
    unique_values,
    sum(greatest(abs(observed - expected) - if(dof = 1, 0.5, 0), 0) ** 2 / expected) AS chi2_statistic,
    CASE WHEN dof > 0 THEN sqrt(chi2_statistic / sum(observed)) END AS cramers_v,
    dof
FROM expectations JOIN ${column_screen} USING (feature)
GROUP BY feature, unique_values, dof
