-- Distinct changes per UTC hour of commit and operation, with summed amounts.
WITH c AS (SELECT DISTINCT ON (seq) * FROM txn_changes)
SELECT CAST(date_trunc('hour', commit_ts) AS TIMESTAMP) AS window_start,
       CAST(date_trunc('hour', commit_ts) AS TIMESTAMP) + INTERVAL 1 HOUR AS window_end,
       op, count(*) AS changes, CAST(sum(amount) AS DECIMAL(38, 2)) AS amount_sum
FROM c
GROUP BY ALL
