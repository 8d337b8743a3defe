WITH projections AS (SELECT segment, CAST(2023 + n AS INTEGER) AS year,
    CAST(printf('%.2f', base_size * pow(1.0 + cagr_pct / 100.0, CAST(n AS DOUBLE))) AS DOUBLE) AS projected_size
FROM segments, range(1, 6) AS r(n))
SELECT year, count(projected_size) AS segments,
    CAST(sum(CAST(projected_size AS DECIMAL(38,2))) AS DOUBLE) AS total_size
FROM projections GROUP BY year ORDER BY year
