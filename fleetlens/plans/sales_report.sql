WITH status_rows AS (    WITH listed(position, status) AS (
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
    FROM agg
),
industry_rows AS (    WITH listed(position, industry) AS (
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
    FROM agg
)
SELECT 'status' AS report, position, status AS label, deals, units_quoted, total_value, avg_deal_size,
    running_share, deal_share, CAST(NULL AS DECIMAL(22,2)) AS won_value, CAST(NULL AS DOUBLE) AS win_rate
FROM status_rows
UNION ALL
SELECT 'industry', position, industry, deals, units_quoted, total_value, NULL, NULL, NULL, won_value, win_rate
FROM industry_rows
