SELECT u.unit_id, u.serial_number, u.model_version, c.company_name, c.industry, u.deployed_date,
    CAST(CASE WHEN u.deployed_date <= DATE '2025-06-30' THEN date_part('year', age(DATE '2025-06-30', u.deployed_date)) ELSE -date_part('year', age(u.deployed_date, DATE '2025-06-30')) END AS INTEGER) AS age_years,
    CAST(CASE WHEN u.deployed_date <= DATE '2025-06-30' THEN date_part('month', age(DATE '2025-06-30', u.deployed_date)) ELSE -date_part('month', age(u.deployed_date, DATE '2025-06-30')) END AS INTEGER) AS age_months,
    CAST(CASE WHEN u.deployed_date <= DATE '2025-06-30' THEN date_part('day', age(DATE '2025-06-30', u.deployed_date)) ELSE -date_part('day', age(u.deployed_date, DATE '2025-06-30')) END AS INTEGER) AS age_days
FROM units u JOIN customers c ON u.customer_id = c.customer_id
WHERE u.status = 'Deployed'
ORDER BY u.deployed_date ASC NULLS LAST, u.unit_id
