SELECT product_id,
       trim(product_name, ' ') AS product_name,
       trim(category, ' ') AS category,
       price, _source_file, _ingestion_timestamp, _pipeline_run_id
FROM raw_products
