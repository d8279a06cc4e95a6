SELECT order_item_id, unit_price, _ingestion_timestamp FROM raw_order_items WHERE unit_price <= 0
