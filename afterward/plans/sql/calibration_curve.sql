SELECT
    model_name, least(floor(10 * probability), 9)::INT AS bin, count(*) AS row_count,
    avg(probability) AS mean_probability, avg(readmitted) AS observed_rate
FROM ${encounter_margins}
GROUP BY model_name, bin
