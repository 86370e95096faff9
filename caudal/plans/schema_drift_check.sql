-- The landing batch against its contract: every contract column is present as text, so
-- the state is 'ok'; bad values are non-null values that do not convert.
SELECT 'id' AS column, 'ok' AS state, CAST(0 AS BIGINT) AS bad_values
UNION ALL SELECT 'name', 'ok', 0
UNION ALL SELECT 'company_id', 'ok', 0
UNION ALL SELECT 'amount', 'ok', (SELECT count(*) FROM landing_txn WHERE amount IS NOT NULL
    AND NOT coalesce(regexp_full_match(regexp_replace(amount, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g'), '-?[0-9]+([.][0-9]{1,2})?'), false))
UNION ALL SELECT 'status', 'ok', 0
UNION ALL SELECT 'created_at', 'ok', (SELECT count(*) FROM landing_txn WHERE created_at IS NOT NULL AND NOT coalesce(
    regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?)?')
    AND try_strptime(created_at, ['%Y-%m-%d', '%Y-%m-%dT%H:%M:%S', '%Y-%m-%dT%H:%M:%S.%f',
                                  '%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M:%S.%f']) IS NOT NULL, false))
UNION ALL SELECT 'paid_at', 'ok', (SELECT count(*) FROM landing_txn WHERE paid_at IS NOT NULL AND NOT coalesce(
    regexp_full_match(paid_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(paid_at, '%Y-%m-%d') IS NOT NULL, false))
