-- CRM customer ids grouped by shared valid email or phone, transitively.
WITH RECURSIVE norm AS (
  SELECT customer_id, lower(nullif(regexp_replace(email, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g'), '')) AS e,
         CASE WHEN length(regexp_replace(phone, '[^0-9]', '', 'g')) = 12 AND starts_with(regexp_replace(phone, '[^0-9]', '', 'g'), '52') THEN substr(regexp_replace(phone, '[^0-9]', '', 'g'), 3) ELSE regexp_replace(phone, '[^0-9]', '', 'g') END AS p
  FROM crm_customers
), keys AS (
  SELECT customer_id, 'e:' || e AS k FROM norm WHERE regexp_full_match(e, '[^@\t-\r\x{85}\p{Z}]+@[^@\t-\r\x{85}\p{Z}]+')
  UNION SELECT customer_id, 'p:' || p FROM norm WHERE length(p) = 10
), links AS (
  SELECT DISTINCT a.customer_id AS u, b.customer_id AS v FROM keys a JOIN keys b ON a.k = b.k
), reach(u, v) AS (
  SELECT u, v FROM links
  UNION
  SELECT r.u, l.v FROM reach r JOIN links l ON l.u = r.v
), comp AS (
  SELECT u AS customer_id, min(v) AS component_id FROM reach GROUP BY u
), labelled AS (
  SELECT i.customer_id, coalesce(c.component_id, i.customer_id) AS component_id
  FROM (SELECT DISTINCT customer_id FROM crm_customers) i LEFT JOIN comp c ON c.customer_id = i.customer_id
)
SELECT customer_id, component_id, count(*) OVER (PARTITION BY component_id) AS component_size FROM labelled
