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
),
fact AS (
  SELECT i.order_item_id, i.order_id, o.customer_id, i.product_id, o.order_date, o.status,
         i.quantity, i.unit_price,
         CAST(CAST(i.quantity AS DECIMAL(20,0)) * i.unit_price AS DECIMAL(31,2)) AS sales_amount,
         greatest(i._ingestion_timestamp, o._ingestion_timestamp) AS _ingestion_timestamp
  FROM cur_items i JOIN cur_orders o ON i.order_id = o.order_id
)
SELECT order_date, status, count(*) AS items, sum(quantity) AS quantity,
       CAST(sum(sales_amount) AS DECIMAL(38,2)) AS sales_amount
FROM fact GROUP BY order_date, status
