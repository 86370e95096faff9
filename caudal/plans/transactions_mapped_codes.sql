-- Source codes mapped to standard codes; every input row kept.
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
cm AS (SELECT DISTINCT source_system, domain, source_value, canonical_value FROM code_map)
SELECT t.source_system, t.transaction_id, t.updated_at,
       t.product_id AS source_product_id, p.canonical_value AS product_id,
       t.transaction_status AS source_status, s.canonical_value AS status,
       t.channel AS source_channel, c.canonical_value AS channel,
       list_sort(list_filter(['product', 'status', 'channel'],
         lambda d: (d = 'product' AND p.canonical_value IS NULL) OR (d = 'status' AND s.canonical_value IS NULL)
              OR (d = 'channel' AND c.canonical_value IS NULL))) AS unmapped
FROM tagged t
LEFT JOIN cm p ON p.domain = 'product' AND p.source_system = t.source_system AND p.source_value = t.product_id
LEFT JOIN cm s ON s.domain = 'status' AND s.source_system = t.source_system AND s.source_value = t.transaction_status
LEFT JOIN cm c ON c.domain = 'channel' AND c.source_system = t.source_system AND c.source_value = t.channel
