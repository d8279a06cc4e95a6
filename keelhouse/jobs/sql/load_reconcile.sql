SELECT pipeline_run_id, target_table, sum(logged) AS logged_rows, sum(stored) AS stored_rows, sum(stored) - sum(logged) AS difference
FROM (
  SELECT pipeline_run_id, target_table, CASE WHEN status = 'SUCCESS' THEN coalesce(rows_loaded, 0) ELSE 0 END AS logged, 0 AS stored FROM ingestion_file_log
  UNION ALL SELECT _pipeline_run_id, 'RAW_CUSTOMERS', 0, 1 FROM raw_customers
  UNION ALL SELECT _pipeline_run_id, 'RAW_PRODUCTS', 0, 1 FROM raw_products
  UNION ALL SELECT _pipeline_run_id, 'RAW_ORDERS', 0, 1 FROM raw_orders
  UNION ALL SELECT _pipeline_run_id, 'RAW_ORDER_ITEMS', 0, 1 FROM raw_order_items
)
GROUP BY pipeline_run_id, target_table
