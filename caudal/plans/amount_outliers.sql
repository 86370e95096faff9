-- Landing rows with a negative, unreadable or extremely high amount (Tukey fence, k = 3).
WITH valued AS (
  SELECT *, CASE WHEN coalesce(regexp_full_match(regexp_replace(amount, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g'), '-?[0-9]+([.][0-9]{1,2})?'), false) THEN TRY_CAST(regexp_replace(amount, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g') AS DECIMAL(18, 2)) END AS amount_value
  FROM landing_txn
), q AS (
  SELECT quantile_cont(CAST(amount_value AS DOUBLE), 0.25) AS q1,
         quantile_cont(CAST(amount_value AS DOUBLE), 0.75) AS q3 FROM valued
), flagged AS (
  SELECT v.*, CASE WHEN amount_value < 0 THEN 'negative'
                   WHEN CAST(amount_value AS DOUBLE) > q.q3 + 3 * (q.q3 - q.q1) THEN 'high'
                   WHEN amount_value IS NULL AND NOT (amount IS NULL OR regexp_full_match(amount, '[\t-\r\x{85}\p{Z}]*')) THEN 'unparsable' END AS reason
  FROM valued v, q
)
SELECT id, name, company_id, amount, status, created_at, paid_at, amount_value, reason FROM flagged WHERE reason IS NOT NULL
