WITH clean_units AS (
    SELECT
        upper(regexp_replace(serial_number, '^[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS serial_number,
        model_version,
        regexp_replace(coalesce(customer, ''), '^[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS customer,
        regexp_replace(coalesce(industry, 'Unknown'), '^[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS industry,
        regexp_replace(status, '^[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS status,
        CASE WHEN regexp_full_match(regexp_replace(deployed_date, '^[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d{1,6})?)?)?') THEN TRY_CAST(regexp_replace(deployed_date, '^[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS TIMESTAMP) END AS deployed_date,
        unit_price_usd,
        source_file,
        received_at,
        coalesce(regexp_replace(status, '^[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') = 'Deployed', false) AS is_deployed
    FROM field_units
),
keyed_units AS (
    SELECT unit_id, upper(regexp_replace(serial_number, '^[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS k FROM units WHERE serial_number IS NOT NULL
),
events AS (
    SELECT k.unit_id, r.received_at AS event_time, 'field_report' AS event_type, r.status,
        r.source_file, CAST(NULL AS BIGINT) AS consumable_id, CAST(NULL AS BIGINT) AS quantity,
        CAST(NULL AS DECIMAL(22,2)) AS amount, CAST(NULL AS BIGINT) AS warranty_id
    FROM clean_units r JOIN keyed_units k ON r.serial_number = k.k AND k.k <> ''
    UNION ALL
    SELECT unit_id, CAST(order_date AS TIMESTAMP), 'consumable_order', NULL, NULL, consumable_id, quantity,
        CAST(total_cost AS DECIMAL(22,2)), NULL
    FROM consumable_orders
    UNION ALL
    SELECT unit_id, CAST(start_date AS TIMESTAMP), 'warranty_start', NULL, NULL, NULL, NULL, NULL, warranty_id
    FROM warranties
    UNION ALL
    SELECT unit_id, CAST(end_date AS TIMESTAMP), 'warranty_end', NULL, NULL, NULL, NULL, NULL, warranty_id
    FROM warranties
)
SELECT * FROM events WHERE unit_id IS NOT NULL AND event_time IS NOT NULL
