WITH v AS (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY _ingestion_timestamp ASC NULLS FIRST, _pipeline_run_id ASC NULLS FIRST, customer_id ASC NULLS FIRST, order_date ASC NULLS FIRST, status ASC NULLS FIRST, _source_file ASC NULLS FIRST) AS rn
  FROM (SELECT order_id, customer_id, order_date, lower(trim(status, ' ')) AS status, _source_file, _ingestion_timestamp, _pipeline_run_id FROM raw_orders) s WHERE order_id IS NOT NULL
)
SELECT b.order_id, b.status, b._ingestion_timestamp, b._pipeline_run_id
FROM v b JOIN v a ON a.order_id = b.order_id AND a.rn = b.rn - 1
WHERE a.customer_id IS NOT DISTINCT FROM b.customer_id AND a.order_date IS NOT DISTINCT FROM b.order_date
  AND a.status IS NOT DISTINCT FROM b.status
