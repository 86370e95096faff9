-- A first extract window up to the latest change returns every row of system A.
SELECT * FROM core_txn_a WHERE updated_at <= (SELECT max(updated_at) FROM core_txn_a)
