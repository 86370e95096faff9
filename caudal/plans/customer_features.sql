-- Recency, frequency, spend, breadth and digital share per customer before 2026-01-01 UTC.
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
SELECT global_customer_id,
       CAST(date_diff('day', max(CAST(transaction_date AS DATE)) FILTER (WHERE status = 'APPROVED'), DATE '2026-01-01') AS INTEGER) AS recency_days,
       count(*) FILTER (WHERE status = 'APPROVED') AS frequency,
       CAST(coalesce(sum(amount_mxn) FILTER (WHERE status = 'APPROVED'), 0) AS DECIMAL(38, 2)) AS monetary_mxn,
       count(DISTINCT product_id) FILTER (WHERE status = 'APPROVED') AS products_distinct,
       CASE WHEN count(*) FILTER (WHERE status = 'APPROVED') > 0
            THEN (count(*) FILTER (WHERE status = 'APPROVED' AND channel IN ('ONLINE', 'MOBILE')))
                 / (count(*) FILTER (WHERE status = 'APPROVED')) END AS digital_share
FROM silver
WHERE global_customer_id IS NOT NULL AND transaction_date < TIMESTAMP '2026-01-01 00:00:00'
GROUP BY global_customer_id
