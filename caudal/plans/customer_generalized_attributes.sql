-- Age band, postal zone and email domain in place of personal data.
WITH latest AS (
  SELECT * FROM crm_customers
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC) = 1
), emails AS (
  SELECT *, lower(nullif(regexp_replace(email, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g'), '')) AS e,
         regexp_replace(phone, '[^0-9]', '', 'g') AS digits
  FROM latest
), silver_customers AS (
  SELECT l.customer_id, x.global_customer_id,
         upper(nullif(regexp_replace(regexp_replace(l.name, '[\t-\r\x{85}\p{Z}]+', ' ', 'g'), '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g'), '')) AS name,
         CASE lower(regexp_replace(l.gender, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g')) WHEN 'f' THEN 'F' WHEN 'femenino' THEN 'F' WHEN 'm' THEN 'M'
              WHEN 'masculino' THEN 'M' WHEN 'x' THEN 'X' END AS gender,
         upper(nullif(regexp_replace(l.customer_segment, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g'), '')) AS customer_segment,
         CASE WHEN regexp_full_match(l.e, '[^@\t-\r\x{85}\p{Z}]+@[^@\t-\r\x{85}\p{Z}]+') THEN l.e END AS email,
         CASE WHEN length(CASE WHEN length(l.digits) = 12 AND starts_with(l.digits, '52') THEN substr(l.digits, 3) ELSE l.digits END) = 10
              THEN CASE WHEN length(l.digits) = 12 AND starts_with(l.digits, '52') THEN substr(l.digits, 3) ELSE l.digits END END AS phone,
         nullif(regexp_replace(regexp_replace(l.address, '[\t-\r\x{85}\p{Z}]+', ' ', 'g'), '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g'), '') AS address,
         upper(nullif(regexp_replace(l.customer_status, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g'), '')) AS customer_status,
         CASE WHEN l.birth_date = DATE '1900-01-01' OR l.birth_date > CAST(l.updated_at AS DATE) THEN NULL
              ELSE l.birth_date END AS birth_date,
         l.created_at, l.updated_at
  FROM emails l
  LEFT JOIN customer_xref x ON x.source_system = 'CRM' AND x.source_customer_id = l.customer_id
)
SELECT customer_id, global_customer_id,
       CASE WHEN birth_date IS NULL OR birth_date > DATE '2026-01-01' THEN NULL
            WHEN age < 18 THEN '<18' WHEN age < 25 THEN '18-24' WHEN age < 35 THEN '25-34'
            WHEN age < 45 THEN '35-44' WHEN age < 55 THEN '45-54' WHEN age < 65 THEN '55-64' ELSE '65+' END AS age_band,
       CASE WHEN regexp_extract(address, 'C\.P\. ([0-9]{5})(?:[^0-9]|$)', 1) <> ''
            THEN substr(regexp_extract(address, 'C\.P\. ([0-9]{5})(?:[^0-9]|$)', 1), 1, 2) END AS zone,
       CASE WHEN email IS NOT NULL THEN split_part(email, '@', 2) END AS email_domain
FROM (SELECT *, 2026 - year(birth_date)
                - CASE WHEN month(birth_date) > 1 OR (month(birth_date) = 1 AND day(birth_date) > 1) THEN 1 ELSE 0 END AS age
      FROM silver_customers)
