-- Every customer id of systems A and B with its global customer id.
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
)
SELECT t.source_system, t.customer_id AS source_customer_id, x.global_customer_id,
       x.global_customer_id IS NOT NULL AS resolved, count(DISTINCT t.transaction_id) AS transactions
FROM tagged t
LEFT JOIN customer_xref x ON x.source_system = t.source_system AND x.source_customer_id = t.customer_id
GROUP BY ALL
