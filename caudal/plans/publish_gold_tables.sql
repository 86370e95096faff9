-- Row counts of the published Gold tables.
SELECT 'fact_transactions' AS table_name, count(*) AS rows FROM (
WITH tagged AS (
  SELECT 'A' AS source_system, transaction_id, customer_id, product_id, product_type, amount, currency,
         transaction_date + INTERVAL 6 HOUR AS transaction_date, transaction_status, channel, branch_id,
         updated_at + INTERVAL 6 HOUR AS updated_at
  FROM core_txn_a
  UNION ALL
  SELECT 'B', transaction_id, customer_id, product_id, product_type, amount, currency,
         CAST(transaction_date AS TIMESTAMP), transaction_status, channel, branch_id,
         CAST(updated_at AS TIMESTAMP)
  FROM core_txn_b
),
latest AS (
  SELECT * FROM tagged
  QUALIFY row_number() OVER (PARTITION BY source_system, transaction_id ORDER BY updated_at DESC) = 1
),
cm AS (SELECT DISTINCT source_system, domain, source_value, canonical_value FROM code_map),
rates AS (
  SELECT currency, CAST(unnest(generate_series(valid_from, valid_to - 1, INTERVAL 1 DAY)) AS DATE) AS day, rate
  FROM fx_rates
),
silver AS (
SELECT sha256(l.source_system || ':' || l.transaction_id) AS global_transaction_id,
       l.transaction_id AS source_transaction_id,
       x.global_customer_id,
       l.customer_id AS source_customer_id,
       p.canonical_value AS product_id,
       l.product_id AS source_product_id,
       l.source_system, l.transaction_date, l.amount,
       upper(regexp_replace(l.currency, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g')) AS currency,
       s.canonical_value AS status,
       c.canonical_value AS channel,
       CAST(round(CAST(l.amount AS DECIMAL(38, 2)) * r.rate, 2) AS DECIMAL(18, 2)) AS amount_mxn
FROM latest l
LEFT JOIN cm p ON p.domain = 'product' AND p.source_system = l.source_system AND p.source_value = l.product_id
LEFT JOIN cm s ON s.domain = 'status' AND s.source_system = l.source_system AND s.source_value = l.transaction_status
LEFT JOIN cm c ON c.domain = 'channel' AND c.source_system = l.source_system AND c.source_value = l.channel
LEFT JOIN customer_xref x ON x.source_system = l.source_system AND x.source_customer_id = l.customer_id
LEFT JOIN rates r ON r.currency = upper(regexp_replace(l.currency, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g'))
                 AND r.day = CAST(l.transaction_date AS DATE)
)
SELECT global_transaction_id, source_system, source_transaction_id,
       CAST(strftime(transaction_date, '%Y%m%d') AS INTEGER) AS date_key,
       global_customer_id, product_id, channel, status,
       coalesce(status = 'APPROVED', false) AS is_approved, amount_mxn
FROM silver
) AS fact_transactions
UNION ALL
SELECT 'dim_customer' AS table_name, count(*) AS rows FROM (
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
),
gen AS (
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
), picked AS (
  SELECT * FROM silver_customers WHERE global_customer_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY global_customer_id ORDER BY updated_at DESC, customer_id) = 1
)
SELECT p.global_customer_id, p.customer_segment, p.customer_status, p.gender, g.age_band, g.zone, g.email_domain,
       CAST(p.created_at AS DATE) AS customer_since
FROM picked p JOIN gen g ON g.customer_id = p.customer_id
) AS dim_customer
UNION ALL
SELECT 'dim_product' AS table_name, count(*) AS rows FROM (
SELECT canonical_value AS product_id,
       list_sort(list_distinct(list(source_system))) AS source_systems,
       list_sort(list_distinct(list(source_value))) AS source_product_ids
FROM code_map
WHERE domain = 'product'
GROUP BY canonical_value
) AS dim_product
UNION ALL
SELECT 'daily_kpis' AS table_name, count(*) AS rows FROM (
WITH tagged AS (
  SELECT 'A' AS source_system, transaction_id, customer_id, product_id, product_type, amount, currency,
         transaction_date + INTERVAL 6 HOUR AS transaction_date, transaction_status, channel, branch_id,
         updated_at + INTERVAL 6 HOUR AS updated_at
  FROM core_txn_a
  UNION ALL
  SELECT 'B', transaction_id, customer_id, product_id, product_type, amount, currency,
         CAST(transaction_date AS TIMESTAMP), transaction_status, channel, branch_id,
         CAST(updated_at AS TIMESTAMP)
  FROM core_txn_b
),
latest AS (
  SELECT * FROM tagged
  QUALIFY row_number() OVER (PARTITION BY source_system, transaction_id ORDER BY updated_at DESC) = 1
),
cm AS (SELECT DISTINCT source_system, domain, source_value, canonical_value FROM code_map),
rates AS (
  SELECT currency, CAST(unnest(generate_series(valid_from, valid_to - 1, INTERVAL 1 DAY)) AS DATE) AS day, rate
  FROM fx_rates
),
silver AS (
SELECT sha256(l.source_system || ':' || l.transaction_id) AS global_transaction_id,
       l.transaction_id AS source_transaction_id,
       x.global_customer_id,
       l.customer_id AS source_customer_id,
       p.canonical_value AS product_id,
       l.product_id AS source_product_id,
       l.source_system, l.transaction_date, l.amount,
       upper(regexp_replace(l.currency, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g')) AS currency,
       s.canonical_value AS status,
       c.canonical_value AS channel,
       CAST(round(CAST(l.amount AS DECIMAL(38, 2)) * r.rate, 2) AS DECIMAL(18, 2)) AS amount_mxn
FROM latest l
LEFT JOIN cm p ON p.domain = 'product' AND p.source_system = l.source_system AND p.source_value = l.product_id
LEFT JOIN cm s ON s.domain = 'status' AND s.source_system = l.source_system AND s.source_value = l.transaction_status
LEFT JOIN cm c ON c.domain = 'channel' AND c.source_system = l.source_system AND c.source_value = l.channel
LEFT JOIN customer_xref x ON x.source_system = l.source_system AND x.source_customer_id = l.customer_id
LEFT JOIN rates r ON r.currency = upper(regexp_replace(l.currency, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g'))
                 AND r.day = CAST(l.transaction_date AS DATE)
)
SELECT CASE grouping(txn_date, product_id, channel) WHEN 0 THEN 'day_product_channel'
            WHEN 1 THEN 'day_product' WHEN 3 THEN 'day' ELSE 'all' END AS grouping_level,
       txn_date, product_id, channel,
       count(*) AS transactions,
       count(*) FILTER (WHERE status = 'APPROVED') AS approved_transactions,
       CAST(coalesce(sum(amount_mxn) FILTER (WHERE status = 'APPROVED'), 0) AS DECIMAL(38, 2)) AS approved_amount_mxn,
       count(DISTINCT global_customer_id) AS customers
FROM (SELECT *, CAST(transaction_date AS DATE) AS txn_date FROM silver) s
GROUP BY ROLLUP (txn_date, product_id, channel)
) AS daily_kpis
