-- Per company and day: readable amounts, their total, negative and unreadable ones.
WITH clean AS (
SELECT
  id, name, company_id, amount, status, created_at, paid_at,
  CASE WHEN regexp_replace(name, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g') = '' THEN NULL
       ELSE upper(regexp_replace(regexp_replace(name, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g'),
                                 '[\t-\r\x{85}\p{Z}]+', ' ', 'g')) END AS name_clean,
  nullif(regexp_replace(company_id, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g'), '') AS company_id_clean,
  CASE WHEN regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?)?')
       THEN try_strptime(created_at, ['%Y-%m-%d', '%Y-%m-%dT%H:%M:%S', '%Y-%m-%dT%H:%M:%S.%f',
                                      '%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M:%S.%f']) END AS created_at_ts,
  CAST(created_at_ts AS DATE) AS created_date,
  id IS NULL AS id_is_null,
  name_clean IS NULL AS name_is_invalid,
  company_id_clean IS NULL AS company_id_is_invalid,
  created_at_ts IS NULL AS created_at_is_invalid
FROM landing_txn
), valued AS (
  SELECT *, CASE WHEN regexp_full_match(regexp_replace(amount, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g'), '-?[0-9]+([.][0-9]{1,2})?')
                 THEN TRY_CAST(regexp_replace(amount, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g') AS DECIMAL(18, 2)) END AS amount_value
  FROM clean
)
SELECT name_clean AS name, created_date, count(*) AS rows, count(amount_value) AS amount_rows,
       CAST(coalesce(sum(amount_value), 0) AS DECIMAL(38, 2)) AS amount_total,
       count(*) FILTER (WHERE amount_value < 0) AS negative_amounts,
       count(*) FILTER (WHERE amount_value IS NULL AND NOT (amount IS NULL OR regexp_full_match(amount, '[\t-\r\x{85}\p{Z}]*'))) AS unreadable_amounts
FROM valued
GROUP BY name_clean, created_date
