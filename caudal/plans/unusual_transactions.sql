-- Approved transactions above 20 times the customer's median of the three months before.
WITH approved AS MATERIALIZED (
  SELECT *, date_trunc('month', transaction_date) AS month FROM @{silver_transactions}
  WHERE status = 'APPROVED' AND global_customer_id IS NOT NULL AND transaction_date IS NOT NULL AND amount_mxn IS NOT NULL
), usual AS (
  SELECT m.global_customer_id, m.month, count(*) AS n, list_sort(list(e.amount_mxn)) AS amounts
  FROM (SELECT DISTINCT global_customer_id, month FROM approved) m
  JOIN approved e ON e.global_customer_id = m.global_customer_id AND e.month < m.month AND e.month >= m.month - INTERVAL 3 MONTH
  GROUP BY m.global_customer_id, m.month
), medians AS (
  SELECT global_customer_id, month, n, CAST((amounts[(n + 1) // 2] + amounts[n // 2 + 1]) * 0.5 AS DECIMAL(19, 3)) AS median
  FROM usual WHERE n >= 5
)
SELECT a.source_system, a.source_transaction_id, a.global_customer_id, a.transaction_date, a.amount_mxn,
       m.n AS earlier_transactions, m.median AS usual_amount_mxn
FROM approved a JOIN medians m USING (global_customer_id, month)
WHERE m.median > 0 AND a.amount_mxn > 20 * m.median
