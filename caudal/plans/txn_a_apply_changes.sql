-- System A's latest extract rows with the change feed applied; the greatest seq decides.
WITH snapshot AS (
  SELECT -1 AS seq, 'S' AS op, transaction_id, customer_id, product_id, product_type, amount, currency, transaction_date, transaction_status, channel, branch_id, updated_at
  FROM core_txn_a
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY updated_at DESC) = 1
), changes AS (
  SELECT DISTINCT ON (seq) seq, op, transaction_id, customer_id, product_id, product_type, amount, currency, transaction_date, transaction_status, channel, branch_id, updated_at FROM txn_changes
), merged AS (
  SELECT * FROM snapshot UNION ALL SELECT * FROM changes
)
SELECT transaction_id, customer_id, product_id, product_type, amount, currency, transaction_date, transaction_status, channel, branch_id, updated_at
FROM merged
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY seq DESC) = 1 AND op <> 'D'
