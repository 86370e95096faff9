-- Landing rows occurring more than once, with how often.
SELECT id, name, company_id, amount, status, created_at, paid_at, count(*) AS occurrences
FROM landing_txn
GROUP BY ALL
HAVING count(*) >= 2
