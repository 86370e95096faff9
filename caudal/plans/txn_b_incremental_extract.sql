-- A first extract window up to the latest change returns every row of system B.
SELECT * REPLACE (CAST(transaction_date AS TIMESTAMP) AS transaction_date, CAST(updated_at AS TIMESTAMP) AS updated_at)
FROM core_txn_b WHERE updated_at <= (SELECT max(updated_at) FROM core_txn_b)
