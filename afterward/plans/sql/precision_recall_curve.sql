SELECT
    model_name, point, threshold, true_positives + false_positives AS flagged, true_positives,
    true_positives / flagged AS precision, tpr AS recall
FROM ${margin_thresholds}
