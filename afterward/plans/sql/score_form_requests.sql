SELECT request_id, probability, (margin > 0)::INT AS prediction, if(margin > 0, 'High', 'Low') AS risk
FROM ${form_margins}
