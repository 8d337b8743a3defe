WITH listed(position, industry) AS (
    VALUES (1, 'Aerospace'), (2, 'Defense'), (3, 'Marine'), (4, 'Windpower')
),
agg AS (
    SELECT l.position, l.industry, count(d.industry) AS deals,
        coalesce(sum(d.units_quoted), 0) AS units_quoted,
        CAST(coalesce(sum(d.quote_value), 0) AS DECIMAL(22,2)) AS total_value,
        CAST(coalesce(sum(CASE WHEN d.status = 'Won' THEN d.quote_value END), 0) AS DECIMAL(22,2)) AS won_value
    FROM listed l LEFT JOIN deals d ON d.industry = l.industry
    GROUP BY l.position, l.industry
)
SELECT position, industry, deals, units_quoted, total_value, won_value,
    CASE WHEN total_value > 0 THEN CAST(won_value AS DOUBLE) / CAST(total_value AS DOUBLE) ELSE 0.0 END AS win_rate
FROM agg ORDER BY position
