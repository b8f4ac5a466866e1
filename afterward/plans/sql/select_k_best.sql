WITH usable AS (
    SELECT * FROM ${encounter_design_matrix} WHERE readmitted IN (0, 1) AND COLUMNS(*) IS NOT NULL
), cells AS (
    SELECT feature, value, readmitted AS label
    FROM usable UNPIVOT (value FOR feature IN (* EXCLUDE (patient_id, indicators, readmitted)))
    UNION ALL
    SELECT name, list_contains(indicators, name)::DOUBLE, readmitted
    FROM usable, (SELECT DISTINCT unnest(indicators) AS name FROM usable)
), figures AS (
    SELECT
        feature,
        value,
        count(*) OVER (PARTITION BY feature, value, label) * count(*) OVER whole
            / (count(*) OVER (PARTITION BY feature, value) * count(*) OVER same_class) AS lift,
        avg(value) OVER same_class AS class_mean,
        avg(value) OVER whole AS mean
    FROM cells
    WINDOW whole AS (PARTITION BY feature), same_class AS (PARTITION BY feature, label)
    QUALIFY min(value) OVER whole < max(value) OVER whole
), scores AS (
    SELECT
        feature,
        favg(ln(lift)) AS mutual_info,
        fsum(lift - 1) AS chi2,
        fsum((class_mean - mean) ** 2) * (count(*) - 2) / nullif(fsum((value - class_mean) ** 2), 0) AS f_score
    FROM figures
    GROUP BY feature
)
SELECT
    method, feature, score,
    row_number() OVER (PARTITION BY method ORDER BY printf('%.8e', score)::DOUBLE DESC NULLS LAST, feature)::INT
        AS rank,
    rank <= 20 AS selected
FROM scores UNPIVOT INCLUDE NULLS (score FOR method IN (mutual_info, chi2, f_score))
