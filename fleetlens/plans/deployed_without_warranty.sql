WITH covered AS (
    SELECT DISTINCT unit_id FROM warranties
    WHERE start_date <= DATE '2025-06-30' AND end_date >= DATE '2025-06-30' AND unit_id IS NOT NULL
)
SELECT unit_id, serial_number, customer_id, deployed_date
FROM units WHERE status = 'Deployed' AND unit_id NOT IN (SELECT unit_id FROM covered)
