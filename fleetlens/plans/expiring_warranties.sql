SELECT w.warranty_id, u.serial_number, c.company_name, w.end_date, w.warranty_type,
    CAST(w.end_date - DATE '2025-06-30' AS INTEGER) AS days_remaining
FROM warranties w
JOIN units u ON w.unit_id = u.unit_id
JOIN customers c ON u.customer_id = c.customer_id
WHERE w.end_date BETWEEN DATE '2025-06-30' AND DATE '2025-06-30' + INTERVAL 90 DAY
ORDER BY w.end_date, w.warranty_id
