WITH counts AS (SELECT status, count(*) AS count FROM proposals GROUP BY status),
total AS (SELECT sum(count) AS total FROM counts)
SELECT status, count,
    CAST(CAST((2000 * count + total) // (2 * total) AS DECIMAL(18,0)) / 10 AS DECIMAL(4,1)) AS pct
FROM counts, total
ORDER BY count DESC
