-- Company ids carrying more than one cleaned company name.
SELECT company_id_clean AS company_id,
       count(DISTINCT name_clean) AS names_distinct,
       list_sort(list_distinct(list(name_clean))) AS names,
       count(*) AS rows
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
WHERE company_id_clean IS NOT NULL AND name_clean IS NOT NULL
GROUP BY company_id_clean
HAVING count(DISTINCT name_clean) >= 2
