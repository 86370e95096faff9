-- Amounts of every distinct version converted to pesos at the rate of its UTC date.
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
versions AS (SELECT DISTINCT ON (source_system, transaction_id, updated_at) * FROM tagged),
rates AS (
  SELECT currency, CAST(unnest(generate_series(valid_from, valid_to - 1, INTERVAL 1 DAY)) AS DATE) AS day, rate
  FROM fx_rates
)
SELECT v.source_system, v.transaction_id, v.updated_at AS updated_at_utc, v.amount,
       upper(regexp_replace(v.currency, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g')) AS currency, r.rate,
       CAST(round(CAST(v.amount AS DECIMAL(38, 2)) * r.rate, 2) AS DECIMAL(18, 2)) AS amount_mxn
FROM versions v
LEFT JOIN rates r ON r.currency = upper(regexp_replace(v.currency, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g'))
                 AND r.day = CAST(v.transaction_date AS DATE)
