-- Landing rows that carry a user id.
SELECT id, name, company_id, amount, status, created_at, paid_at FROM landing_txn WHERE id IS NOT NULL
