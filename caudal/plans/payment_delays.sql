-- Per company and month: paid rows and the delay from creation to payment.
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
), paid AS (
  SELECT *, CAST(date_trunc('month', created_date) AS DATE) AS month,
         coalesce(lower(regexp_replace(status, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g')) = 'paid', false) AS is_paid,
         CASE WHEN regexp_full_match(paid_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN TRY_CAST(try_strptime(paid_at, '%Y-%m-%d') AS DATE) END AS paid_date
  FROM clean
), delays AS (
  SELECT *, CASE WHEN is_paid THEN date_diff('day', created_date, paid_date) END AS delay FROM paid
)
SELECT name_clean AS name, month,
       count(*) FILTER (WHERE is_paid) AS paid_rows,
       count(*) FILTER (WHERE is_paid AND paid_date IS NOT NULL) AS paid_dated,
       avg(delay) AS avg_delay_days,
       max(delay) AS max_delay_days,
       count(*) FILTER (WHERE delay < 0) AS paid_before_created,
       count(*) FILTER (WHERE is_paid AND paid_date IS NULL
                          AND regexp_replace(paid_at, '[\t-\r\x{85}\p{Z}]+', '', 'g') <> '') AS paid_date_unreadable
FROM delays
GROUP BY name_clean, month
HAVING count(*) FILTER (WHERE is_paid) > 0
