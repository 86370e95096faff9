-- Both systems in the canonical model, repeats kept.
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
SELECT sha256(source_system || ':' || transaction_id) AS global_transaction_id,
       transaction_id AS source_transaction_id, source_system, customer_id AS source_customer_id,
       product_id AS source_product_id, transaction_date, amount, currency,
       transaction_status AS source_status, channel AS source_channel, branch_id, updated_at
FROM tagged
