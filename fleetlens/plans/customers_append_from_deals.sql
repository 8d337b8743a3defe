WITH named AS (
    SELECT regexp_replace(customer, '^[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS company_name,
        nullif(regexp_replace(industry, '^[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') AS industry
    FROM deals
),
companies AS (
    SELECT upper(company_name) AS compared, min(company_name) AS company_name, min(industry) AS industry
    FROM named WHERE company_name <> '' GROUP BY 1
)
SELECT (SELECT max(customer_id) FROM customers) + row_number() OVER (ORDER BY compared) AS customer_id, company_name, industry,
    CAST(NULL AS VARCHAR) AS country, CAST(NULL AS VARCHAR) AS state, CAST(NULL AS VARCHAR) AS contact_name,
    CAST(NULL AS VARCHAR) AS contact_email, TIMESTAMP '2025-06-30 00:00:00' AS created_at
FROM companies
WHERE compared NOT IN (
    SELECT upper(regexp_replace(company_name, '^[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'))
    FROM customers WHERE company_name IS NOT NULL)
