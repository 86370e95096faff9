-- Transaction and update times as UTC instants and dates, one row per version.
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
SELECT DISTINCT source_system, transaction_id, updated_at AS updated_at_utc,
       transaction_date AS transaction_ts_utc, CAST(transaction_date AS DATE) AS transaction_date_utc
FROM tagged
