WITH clean_orders AS (
    SELECT
        upper(regexp_replace(serial_number, '^[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS serial_number,
        item_name,
        quantity,
        CASE WHEN regexp_full_match(regexp_replace(order_date, '^[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d{1,6})?)?)?') THEN TRY_CAST(regexp_replace(order_date, '^[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS TIMESTAMP) END AS order_date,
        unit_price,
        source_file,
        received_at,
        CAST(quantity AS DECIMAL(20,0)) * unit_price AS total_cost
    FROM field_orders
),
ranked AS (
    SELECT *,
        row_number() OVER w AS rn,
        count(*) OVER (PARTITION BY serial_number, item_name, quantity, order_date, unit_price) AS copies
    FROM clean_orders
    WINDOW w AS (PARTITION BY serial_number, item_name, quantity, order_date, unit_price
                 ORDER BY received_at, source_file)
),
serials AS (
    SELECT upper(regexp_replace(serial_number, '^[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS serial, min(unit_id) AS unit_id FROM units GROUP BY 1
),
items AS (
    SELECT upper(regexp_replace(regexp_replace(item_name, '^[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) AS item, min(consumable_id) AS consumable_id
    FROM consumables GROUP BY 1
)
SELECT (SELECT max(order_id) FROM consumable_orders) + row_number() OVER (ORDER BY received_at NULLS FIRST,
        source_file NULLS FIRST, serial_number NULLS FIRST, item_name NULLS FIRST, order_date NULLS FIRST,
        quantity NULLS FIRST, unit_price NULLS FIRST) AS order_id,
    unit_id, consumable_id, quantity, CAST(order_date AS DATE) AS order_date, CAST(NULL AS DATE) AS shipped_date, total_cost
FROM ranked
JOIN serials ON serial = serial_number
JOIN items ON item = upper(regexp_replace(regexp_replace(item_name, '^[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'))
WHERE rn = 1 AND (total_cost IS NULL OR abs(total_cost) < 100000000)
