SELECT r._pipeline_run_id, 'raw_customers' AS table_name,
       count(*) FILTER (WHERE r.customer_id IS NOT NULL AND r._ingestion_timestamp = f.first_ts) AS new_rows,
       count(*) FILTER (WHERE r.customer_id IS NOT NULL AND r._ingestion_timestamp > f.first_ts) AS changed_rows,
       count(*) FILTER (WHERE r.customer_id IS NULL) AS null_key_rows
FROM raw_customers r LEFT JOIN (SELECT customer_id, min(_ingestion_timestamp) AS first_ts FROM raw_customers WHERE customer_id IS NOT NULL GROUP BY customer_id) f
  ON r.customer_id = f.customer_id
GROUP BY r._pipeline_run_id
UNION ALL
SELECT r._pipeline_run_id, 'raw_products' AS table_name,
       count(*) FILTER (WHERE r.product_id IS NOT NULL AND r._ingestion_timestamp = f.first_ts) AS new_rows,
       count(*) FILTER (WHERE r.product_id IS NOT NULL AND r._ingestion_timestamp > f.first_ts) AS changed_rows,
       count(*) FILTER (WHERE r.product_id IS NULL) AS null_key_rows
FROM raw_products r LEFT JOIN (SELECT product_id, min(_ingestion_timestamp) AS first_ts FROM raw_products WHERE product_id IS NOT NULL GROUP BY product_id) f
  ON r.product_id = f.product_id
GROUP BY r._pipeline_run_id
UNION ALL
SELECT r._pipeline_run_id, 'raw_orders' AS table_name,
       count(*) FILTER (WHERE r.order_id IS NOT NULL AND r._ingestion_timestamp = f.first_ts) AS new_rows,
       count(*) FILTER (WHERE r.order_id IS NOT NULL AND r._ingestion_timestamp > f.first_ts) AS changed_rows,
       count(*) FILTER (WHERE r.order_id IS NULL) AS null_key_rows
FROM raw_orders r LEFT JOIN (SELECT order_id, min(_ingestion_timestamp) AS first_ts FROM raw_orders WHERE order_id IS NOT NULL GROUP BY order_id) f
  ON r.order_id = f.order_id
GROUP BY r._pipeline_run_id
UNION ALL
SELECT r._pipeline_run_id, 'raw_order_items' AS table_name,
       count(*) FILTER (WHERE r.order_item_id IS NOT NULL AND r._ingestion_timestamp = f.first_ts) AS new_rows,
       count(*) FILTER (WHERE r.order_item_id IS NOT NULL AND r._ingestion_timestamp > f.first_ts) AS changed_rows,
       count(*) FILTER (WHERE r.order_item_id IS NULL) AS null_key_rows
FROM raw_order_items r LEFT JOIN (SELECT order_item_id, min(_ingestion_timestamp) AS first_ts FROM raw_order_items WHERE order_item_id IS NOT NULL GROUP BY order_item_id) f
  ON r.order_item_id = f.order_item_id
GROUP BY r._pipeline_run_id
