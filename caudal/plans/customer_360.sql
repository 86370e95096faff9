-- One row per global customer: profile, linked systems and activity.
WITH silver AS MATERIALIZED @{silver_transactions},
linked AS (
  SELECT global_customer_id, list_sort(list(DISTINCT source_system)) AS systems
  FROM customer_xref GROUP BY global_customer_id
), favourite AS (
  SELECT global_customer_id, channel FROM silver WHERE channel IS NOT NULL
  GROUP BY global_customer_id, channel
  QUALIFY row_number() OVER (PARTITION BY global_customer_id ORDER BY count(*) DESC, channel) = 1
), activity AS (
  SELECT global_customer_id, count(*) FILTER (source_system = 'A') AS a, count(*) FILTER (source_system = 'B') AS b,
         max(transaction_date) AS last_transaction, sum(amount_mxn) FILTER (status = 'APPROVED') AS amount,
         list_sort(list(DISTINCT product_id) FILTER (status = 'APPROVED' AND product_id IS NOT NULL)) AS products
  FROM silver GROUP BY global_customer_id
)
SELECT l.global_customer_id, d.customer_segment, d.customer_status, d.age_band, d.zone, l.systems,
       coalesce(t.a, 0) AS transactions_a, coalesce(t.b, 0) AS transactions_b, t.last_transaction,
       f.channel AS main_channel, coalesce(t.amount, 0) AS approved_amount_mxn, coalesce(t.products, []) AS products
FROM linked l
LEFT JOIN @{gold_dim_customer} d USING (global_customer_id)
LEFT JOIN activity t USING (global_customer_id)
LEFT JOIN favourite f USING (global_customer_id)
