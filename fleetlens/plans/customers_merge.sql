WITH records AS (
    SELECT *, coalesce(nullif(upper(regexp_replace(company_name, '^[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), ''), '#' || customer_id) AS company,
        coalesce(regexp_replace(company_name, '^[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') <> '' AS has_name, coalesce(regexp_replace(industry, '^[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') <> '' AS has_industry,
        coalesce(regexp_replace(country, '^[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') <> '' OR coalesce(regexp_replace(state, '^[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') <> '' AS has_place,
        coalesce(regexp_replace(contact_name, '^[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') <> '' OR coalesce(regexp_replace(contact_email, '^[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') <> '' AS has_contact
    FROM customers
),
u AS (SELECT company, count(*) AS n FROM units JOIN records USING (customer_id) GROUP BY 1),
p AS (SELECT company, count(*) AS n FROM proposals JOIN records USING (customer_id) GROUP BY 1),
merged AS (
    SELECT company, min(customer_id) AS customer_id,
        first(company_name ORDER BY customer_id) FILTER (WHERE has_name) AS company_name,
        first(industry ORDER BY customer_id) FILTER (WHERE has_industry) AS industry,
        first(country ORDER BY customer_id) FILTER (WHERE has_place) AS country,
        first(state ORDER BY customer_id) FILTER (WHERE has_place) AS state,
        first(contact_name ORDER BY customer_id) FILTER (WHERE has_contact) AS contact_name,
        first(contact_email ORDER BY customer_id) FILTER (WHERE has_contact) AS contact_email,
        min(created_at) AS created_at, count(*) AS merged_records
    FROM records GROUP BY 1
)
SELECT merged.* EXCLUDE (company), coalesce(u.n, 0) AS units, coalesce(p.n, 0) AS proposals
FROM merged LEFT JOIN u USING (company) LEFT JOIN p USING (company)
