WITH reports AS (
    SELECT upper(regexp_replace(serial_number, '^[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS serial_number,
        regexp_replace(status, '^[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS status,
        source_file, received_at
    FROM field_units
),
counted AS (
    SELECT * FROM reports WHERE serial_number <> '' AND status <> ''
    QUALIFY row_number() OVER (PARTITION BY serial_number, received_at ORDER BY source_file DESC, status DESC) = 1
),
flagged AS (
    SELECT *, CASE WHEN lower(status) = lag(lower(status)) OVER (PARTITION BY serial_number ORDER BY received_at) THEN 0 ELSE 1 END AS changed
    FROM counted
),
numbered AS (
    SELECT *, sum(changed) OVER (PARTITION BY serial_number ORDER BY received_at) AS period FROM flagged
)
SELECT serial_number, arg_min(status, received_at) AS status, min(received_at) AS valid_from,
    lead(min(received_at)) OVER (PARTITION BY serial_number ORDER BY period) AS valid_to, count(*) AS reports
FROM numbered GROUP BY serial_number, period
