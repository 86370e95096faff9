-- Every raw status value with its frequency and whether it is allowed.
SELECT status,
       lower(regexp_replace(status, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g')) AS normalized,
       count(*) AS rows,
       coalesce(lower(regexp_replace(status, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g')) IN ('paid', 'pending', 'voided'), false) AS allowed
FROM landing_txn
GROUP BY status
