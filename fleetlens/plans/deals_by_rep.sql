SELECT rep, count(*) AS deals,
    CAST(coalesce(sum(quote_value), 0) AS DECIMAL(22,2)) AS total_value,
    CAST(coalesce(sum(CASE WHEN status = 'Won' THEN quote_value END), 0) AS DECIMAL(22,2)) AS won_value,
    CASE WHEN coalesce(sum(quote_value), 0) > 0
         THEN CAST(coalesce(sum(CASE WHEN status = 'Won' THEN quote_value END), 0) AS DOUBLE) / CAST(sum(quote_value) AS DOUBLE)
         ELSE 0.0 END AS win_rate
FROM deals GROUP BY rep
