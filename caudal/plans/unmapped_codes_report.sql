-- Source code values without a standard mapping, with the rows carrying them.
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
cm AS (SELECT DISTINCT source_system, domain, source_value, canonical_value FROM code_map),
codes AS (
  SELECT source_system, 'product' AS domain, product_id AS source_value FROM tagged
  UNION ALL SELECT source_system, 'status', transaction_status FROM tagged
  UNION ALL SELECT source_system, 'channel', channel FROM tagged
)
SELECT source_system, domain, source_value, count(*) AS rows
FROM codes c
WHERE NOT EXISTS (SELECT 1 FROM cm WHERE cm.source_system = c.source_system AND cm.domain = c.domain
                  AND cm.source_value = c.source_value)
GROUP BY ALL
