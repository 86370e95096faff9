-- The CRM export unchanged, tagged with its batch.
SELECT * REPLACE (CAST(created_at AS TIMESTAMP) AS created_at, CAST(updated_at AS TIMESTAMP) AS updated_at), 'CRM' AS source_system, 'crm-export' AS batch_id, current_date AS ingestion_date FROM crm_customers
