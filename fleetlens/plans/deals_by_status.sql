WITH listed(position, status) AS (
    VALUES (1, 'Won'), (2, 'Negotiating'), (3, 'Sent'), (4, 'Draft'), (5, 'Lost')
),
agg AS (
    SELECT l.position, l.status, count(d.status) AS deals,
        coalesce(sum(d.units_quoted), 0) AS units_quoted,
        CAST(coalesce(sum(d.quote_value), 0) AS DECIMAL(22,2)) AS total_value
    FROM listed l LEFT JOIN deals d ON d.status = l.status
    GROUP BY l.position, l.status
)
SELECT position, status, deals, units_quoted, total_value,
    CASE WHEN deals > 0 THEN CAST(total_value AS DOUBLE) / deals ELSE 0.0 END AS avg_deal_size,
    CASE WHEN sum(deals) OVER (ORDER BY position) > 0
         THEN deals / sum(deals) OVER (ORDER BY position) ELSE 0.0 END AS running_share,
    CASE WHEN sum(deals) OVER () > 0 THEN deals / sum(deals) OVER () ELSE 0.0 END AS deal_share
FROM agg ORDER BY position
