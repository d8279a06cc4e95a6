WITH cur_items AS (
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
),
fi AS (SELECT order_item_id, min(_ingestion_timestamp) AS item_first_loaded FROM raw_order_items WHERE order_item_id IS NOT NULL GROUP BY order_item_id),
fo AS (SELECT order_id, min(_ingestion_timestamp) AS order_first_loaded FROM raw_orders WHERE order_id IS NOT NULL GROUP BY order_id)
SELECT c.order_item_id, c.order_id, fi.item_first_loaded, fo.order_first_loaded,
       CAST(floor((epoch_us(fo.order_first_loaded) - epoch_us(fi.item_first_loaded)) / 1000000.0) AS BIGINT) AS delay_seconds
FROM cur_items c JOIN fi ON c.order_item_id = fi.order_item_id JOIN fo ON c.order_id = fo.order_id
WHERE fi.item_first_loaded < fo.order_first_loaded
