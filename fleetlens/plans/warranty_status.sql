SELECT warranty_id, unit_id, start_date, end_date, warranty_type, DATE '2025-06-30' <= end_date AS is_active
FROM warranties
