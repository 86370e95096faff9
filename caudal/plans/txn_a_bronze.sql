-- System A's extract standardized to Bronze: trimmed text, UTC instants, batch columns.
SELECT nullif(regexp_replace(transaction_id, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g'), '') AS transaction_id, nullif(regexp_replace(customer_id, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g'), '') AS customer_id, nullif(regexp_replace(product_id, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g'), '') AS product_id, nullif(regexp_replace(product_type, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g'), '') AS product_type, amount, nullif(regexp_replace(currency, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g'), '') AS currency,
       transaction_date + INTERVAL 6 HOUR AS transaction_date, nullif(regexp_replace(transaction_status, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g'), '') AS transaction_status, nullif(regexp_replace(channel, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g'), '') AS channel,
       nullif(regexp_replace(branch_id, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g'), '') AS branch_id, updated_at + INTERVAL 6 HOUR AS updated_at,
       'A' AS source_system, 'core-a' AS batch_id, current_date AS ingestion_date
FROM core_txn_a
