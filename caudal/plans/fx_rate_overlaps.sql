-- Runs of days covered twice or more, or not at all, per currency.
WITH days AS (
  SELECT currency, CAST(unnest(generate_series(valid_from, valid_to - 1, INTERVAL 1 DAY)) AS DATE) AS d FROM fx_rates
), cov AS (SELECT currency, d, count(*) AS n FROM days GROUP BY ALL),
span AS (SELECT currency, min(valid_from) AS lo, max(valid_to) AS hi FROM fx_rates GROUP BY 1),
cal AS (SELECT currency, CAST(unnest(generate_series(lo, hi - 1, INTERVAL 1 DAY)) AS DATE) AS d FROM span),
iss AS (
  SELECT c.currency, c.d, CASE WHEN v.n IS NULL THEN 'gap' WHEN v.n >= 2 THEN 'overlap' END AS issue
  FROM cal c LEFT JOIN cov v ON v.currency = c.currency AND v.d = c.d
), runs AS (
  SELECT *, d - CAST(row_number() OVER (PARTITION BY currency, issue ORDER BY d) AS INTEGER) AS grp
  FROM iss WHERE issue IS NOT NULL
)
SELECT currency, issue, min(d) AS from_date, max(d) + 1 AS to_date FROM runs GROUP BY currency, issue, grp
