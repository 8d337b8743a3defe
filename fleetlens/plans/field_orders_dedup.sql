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
)
SELECT serial_number, item_name, quantity, order_date, unit_price, total_cost, source_file,
    received_at AS first_received_at, copies
FROM ranked WHERE rn = 1
