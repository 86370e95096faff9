-- Each rule's failing share against the 5% limit, and whether all rules pass.
WITH flags AS (
  SELECT *,
         id IS NULL AS id_required,
         (name IS NULL OR regexp_full_match(name, '[\t-\r\x{85}\p{Z}]*')) AS name_required,
         (company_id IS NULL OR regexp_full_match(company_id, '[\t-\r\x{85}\p{Z}]*')) AS company_id_required,
         created_at_ts IS NULL AS created_at_format,
         paid_at IS NOT NULL AND NOT coalesce(regexp_full_match(paid_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             AND try_strptime(paid_at, '%Y-%m-%d') IS NOT NULL, false) AS paid_at_format,
         NOT coalesce(lower(regexp_replace(status, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g')) IN ('paid', 'pending', 'voided'), false) AS status_allowed,
         NOT coalesce(regexp_full_match(regexp_replace(amount, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g'), '-?[0-9]+([.][0-9]{1,2})?'), false) AS amount_numeric,
         coalesce(regexp_full_match(regexp_replace(amount, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g'), '-?[0-9]+([.][0-9]{1,2})?'), false) AND coalesce(TRY_CAST(regexp_replace(amount, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g') AS DECIMAL(38, 2)) < 0
             OR TRY_CAST(regexp_replace(amount, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g') AS DECIMAL(38, 2)) > 10000000, true) AS amount_range,
         row_number() OVER (PARTITION BY id, name, company_id, amount, status, created_at, paid_at) > 1 AS duplicate_row
  FROM (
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
  ) AS clean
),
counts AS (
  SELECT count(*) AS total_rows, count(*) FILTER (WHERE id_required) AS id_required, count(*) FILTER (WHERE name_required) AS name_required, count(*) FILTER (WHERE company_id_required) AS company_id_required, count(*) FILTER (WHERE created_at_format) AS created_at_format, count(*) FILTER (WHERE paid_at_format) AS paid_at_format, count(*) FILTER (WHERE status_allowed) AS status_allowed, count(*) FILTER (WHERE amount_numeric) AS amount_numeric, count(*) FILTER (WHERE amount_range) AS amount_range, count(*) FILTER (WHERE duplicate_row) AS duplicate_row
  FROM flags
),
fails AS (
SELECT rule, failed_rows, total_rows,
       CASE WHEN total_rows > 0 THEN failed_rows / total_rows ELSE 0.0 END AS failed_share
FROM counts UNPIVOT (failed_rows FOR rule IN (id_required, name_required, company_id_required, created_at_format, paid_at_format, status_allowed, amount_numeric, amount_range, duplicate_row))
)
SELECT rule, failed_rows, total_rows, failed_share, 0.05 AS max_share, failed_share <= 0.05 AS passed,
       bool_and(failed_share <= 0.05) OVER () AS gate_passed
FROM fails
