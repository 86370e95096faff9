-- Every distinct CRM customer version with its validity interval.
WITH v AS (SELECT DISTINCT ON (customer_id, updated_at) * FROM crm_customers)
SELECT customer_id,
       CAST(row_number() OVER (PARTITION BY customer_id ORDER BY updated_at) AS INTEGER) AS version_no,
       CAST(updated_at AS TIMESTAMP) AS valid_from,
       CAST(lead(updated_at) OVER (PARTITION BY customer_id ORDER BY updated_at) AS TIMESTAMP) AS valid_to,
       lead(updated_at) OVER (PARTITION BY customer_id ORDER BY updated_at) IS NULL AS is_current,
       name, gender, customer_segment, email, phone, address, customer_status, birth_date, CAST(created_at AS TIMESTAMP) AS created_at
FROM v
