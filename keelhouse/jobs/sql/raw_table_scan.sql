SELECT order_item_id, order_id, product_id, quantity, unit_price, _source_file, _ingestion_timestamp, _pipeline_run_id FROM raw_order_items
