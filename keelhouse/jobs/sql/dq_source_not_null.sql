SELECT customer_id, _source_file, _ingestion_timestamp, _pipeline_run_id FROM raw_customers WHERE email IS NULL
