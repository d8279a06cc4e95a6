WITH v AS (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY _ingestion_timestamp ASC NULLS FIRST, _pipeline_run_id ASC NULLS FIRST, customer_id ASC NULLS FIRST, order_date ASC NULLS FIRST, status ASC NULLS FIRST, _source_file ASC NULLS FIRST) AS version_number
  FROM (SELECT DISTINCT * FROM (SELECT order_id, customer_id, order_date, lower(trim(status, ' ')) AS status, _source_file, _ingestion_timestamp, _pipeline_run_id FROM raw_orders) s WHERE order_id IS NOT NULL) d
)
SELECT order_id, CAST(version_number AS INTEGER) AS version_number, customer_id, order_date, status,
       _ingestion_timestamp AS valid_from,
       lead(_ingestion_timestamp) OVER (PARTITION BY order_id ORDER BY version_number) AS valid_to,
       lead(version_number) OVER (PARTITION BY order_id ORDER BY version_number) IS NULL AS is_current
FROM v
