SELECT
    make_timestamp(epoch_us(received_at))::DATE AS request_date,
    count(*) AS requests,
    count(*) FILTER (margin > 0) AS high_risk,
    avg(probability) AS mean_probability
FROM ${form_margins}
GROUP BY request_date
