SELECT order_item_id, order_id, product_id, quantity, unit_price,
       _source_file, _ingestion_timestamp, _pipeline_run_id
FROM (
  SELECT *, row_number() OVER (
      PARTITION BY order_item_id
      ORDER BY _ingestion_timestamp DESC NULLS LAST, _pipeline_run_id DESC NULLS LAST,
               order_id DESC NULLS LAST, product_id DESC NULLS LAST, quantity DESC NULLS LAST,
               unit_price DESC NULLS LAST, _source_file DESC NULLS LAST) AS rn
  FROM raw_order_items
) t
WHERE rn = 1
