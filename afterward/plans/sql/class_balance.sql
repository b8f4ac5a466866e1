SELECT
    readmitted,
    count(*) AS row_count,
    count(*) / (SELECT count(readmitted) FROM encounters) AS share,
    if(readmitted = 1, (SELECT count(*) FROM encounters WHERE readmitted = 0) / count(*), 1) AS class_weight
FROM encounters
WHERE readmitted IS NOT NULL
GROUP BY readmitted
