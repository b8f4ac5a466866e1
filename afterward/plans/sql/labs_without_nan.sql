SELECT * REPLACE (
    if(isnan(test_value), NULL, test_value) AS test_value,
    if(isnan(reference_range_low), NULL, reference_range_low) AS reference_range_low,
    if(isnan(reference_range_high), NULL, reference_range_high) AS reference_range_high
)
FROM lab_results
