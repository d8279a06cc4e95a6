SELECT order_id, customer_id, order_date,
       lower(trim(status, ' ')) AS status,
       _source_file, _ingestion_timestamp, _pipeline_run_id
FROM raw_orders
