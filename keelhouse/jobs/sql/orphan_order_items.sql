WITH cur_orders AS (
  SELECT order_id, customer_id, order_date, status, _source_file, _ingestion_timestamp, _pipeline_run_id
  FROM (
    SELECT *, row_number() OVER (
        PARTITION BY order_id
        ORDER BY _ingestion_timestamp DESC NULLS LAST, _pipeline_run_id DESC NULLS LAST,
                 customer_id DESC NULLS LAST, order_date DESC NULLS LAST, status DESC NULLS LAST,
                 _source_file DESC NULLS LAST) AS rn
    FROM (SELECT order_id, customer_id, order_date, lower(trim(status, ' ')) AS status,
                 _source_file, _ingestion_timestamp, _pipeline_run_id
          FROM raw_orders) s
  ) t
  WHERE rn = 1
),
cur_items AS (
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
)
SELECT order_item_id, order_id, 'null_order' AS reason FROM cur_items WHERE order_id IS NULL
UNION ALL
SELECT order_item_id, order_id, 'unknown_order' FROM cur_items
WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM cur_orders WHERE order_id IS NOT NULL)
