SELECT 'raw_customers' AS table_name, count(*) AS row_count FROM raw_customers
UNION ALL SELECT 'raw_products', count(*) FROM raw_products
UNION ALL SELECT 'raw_orders', count(*) FROM raw_orders
UNION ALL SELECT 'raw_order_items', count(*) FROM raw_order_items
UNION ALL SELECT 'ingestion_file_log_success', count(*) FILTER (WHERE status = 'SUCCESS') FROM ingestion_file_log
