-- Each standard product with the systems and source codes mapping to it.
SELECT canonical_value AS product_id,
       list_sort(list_distinct(list(source_system))) AS source_systems,
       list_sort(list_distinct(list(source_value))) AS source_product_ids
FROM code_map
WHERE domain = 'product'
GROUP BY canonical_value
