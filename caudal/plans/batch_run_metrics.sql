-- One audit row for the landing batch: rows read, processed and rejected.
WITH t AS (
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
triaged AS (
  SELECT id, name, company_id, amount, status, created_at, paid_at,
         list_sort(list_filter([CASE WHEN id_required THEN 'id_required' END, CASE WHEN name_required THEN 'name_required' END, CASE WHEN company_id_required THEN 'company_id_required' END, CASE WHEN created_at_format THEN 'created_at_format' END, CASE WHEN paid_at_format THEN 'paid_at_format' END, CASE WHEN status_allowed THEN 'status_allowed' END, CASE WHEN amount_numeric THEN 'amount_numeric' END, CASE WHEN amount_range THEN 'amount_range' END, CASE WHEN duplicate_row THEN 'duplicate_row' END], lambda r: r IS NOT NULL)) AS failed_rules,
         CASE WHEN created_at_format OR name_required THEN 'rejected'
              WHEN amount_numeric OR amount_range OR status_allowed OR company_id_required THEN 'review'
              WHEN id_required OR paid_at_format OR duplicate_row THEN 'warning'
              ELSE 'valid' END AS label
  FROM flags
)
SELECT * FROM triaged
)
SELECT 'landing' AS source_system, 'landing_txn' AS source_table, 'landing' AS batch_id,
       current_date AS ingestion_date, count(*) AS rows_read,
       count(*) - count(*) FILTER (WHERE label = 'rejected') AS rows_processed,
       count(*) FILTER (WHERE label = 'rejected') AS rows_rejected, 'Success' AS status
FROM t
