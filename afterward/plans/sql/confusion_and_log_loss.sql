SELECT
    model_name,
    count(*) FILTER (readmitted = 0 AND margin < 0) AS true_negatives,
    count(*) FILTER (readmitted = 0 AND margin >= 0) AS false_positives,
    count(*) FILTER (readmitted = 1 AND margin < 0) AS false_negatives,
    count(*) FILTER (readmitted = 1 AND margin >= 0) AS true_positives,
    (true_negatives + true_positives) / count(*) AS accuracy,
    avg(-ln(least(greatest(if(readmitted = 1, probability, 1 - probability), 1e-15), 1 - 1e-15))) AS log_loss
FROM ${encounter_margins}
GROUP BY model_name
