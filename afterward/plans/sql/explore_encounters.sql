WITH cells AS (
    SELECT
        column_name,
        cell,
        column_name IN ('gender', 'race', 'a1cresult', 'insulin', 'med_change') AS is_text,
        CASE WHEN NOT is_text THEN try_cast(cell AS DOUBLE) END AS value,
        -- A one-pass deviation of large ids loses digits unless they are first shifted towards 0.
        value - min(value) OVER (PARTITION BY column_name) AS shifted
    FROM (SELECT COLUMNS(*)::VARCHAR FROM encounters) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*))
)
SELECT
    column_name, if(is_text, 'text', 'numeric') AS kind, count(*) AS row_count, count(cell) AS non_null_count,
    avg(value) AS mean, stddev_samp(shifted) AS std, min(value) AS min,
    quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS q50, quantile_cont(value, 0.75) AS q75,
    max(value) AS max
FROM cells
GROUP BY column_name, is_text
