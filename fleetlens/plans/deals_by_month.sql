SELECT CAST(date_trunc('month', deal_date) AS DATE) AS month, status, count(*) AS deals,
    CAST(coalesce(sum(quote_value), 0) AS DECIMAL(22,2)) AS total_value
FROM deals
WHERE status IN ('Won', 'Negotiating', 'Sent', 'Draft', 'Lost') AND deal_date IS NOT NULL
GROUP BY month, status
