WITH points AS ${margin_thresholds}
SELECT * EXCLUDE (positives, negatives) FROM points
QUALIFY point = 1
    OR [positives, negatives]
        IS DISTINCT FROM lead([positives, negatives]) OVER (PARTITION BY model_name ORDER BY point)
UNION ALL
SELECT model_name, 0, NULL, 0, 0, 0 * tpr, 0 * fpr FROM points WHERE point = 1
