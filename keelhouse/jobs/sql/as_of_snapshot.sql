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
          FROM (SELECT * FROM raw_orders WHERE _ingestion_timestamp <= TIMESTAMP '2025-03-31 23:59:59')) s
  ) t
  WHERE rn = 1
)
SELECT * FROM cur_orders
