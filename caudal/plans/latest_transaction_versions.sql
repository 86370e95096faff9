-- Latest version of every transaction per system, times as UTC instants.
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
)
SELECT source_system, transaction_id, customer_id, product_id, product_type, amount, currency,
       transaction_date, transaction_status, channel, branch_id, updated_at
FROM latest
