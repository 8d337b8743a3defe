WITH deployed AS (
    SELECT unit_id, serial_number, unnest(generate_series(deployed_date::TIMESTAMP, TIMESTAMP '2025-06-30', INTERVAL 1 DAY))::DATE AS day
    FROM units WHERE status = 'Deployed' AND deployed_date <= DATE '2025-06-30'
),
bare AS (
    SELECT * FROM deployed d
    WHERE NOT EXISTS (SELECT 1 FROM warranties w WHERE w.unit_id = d.unit_id AND day BETWEEN start_date AND end_date)
),
runs AS (SELECT *, day - row_number() OVER (PARTITION BY unit_id ORDER BY day)::INTEGER AS run FROM bare)
SELECT unit_id, serial_number, min(day) AS gap_start, max(day) AS gap_end, count(*) AS gap_days
FROM runs GROUP BY unit_id, serial_number, run
