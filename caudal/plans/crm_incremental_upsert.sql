-- One row per CRM customer: its latest version.
SELECT customer_id, name, gender, customer_segment, email, phone, address, customer_status, birth_date,
       CAST(created_at AS TIMESTAMP) AS created_at, CAST(updated_at AS TIMESTAMP) AS updated_at
FROM crm_customers
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC) = 1
