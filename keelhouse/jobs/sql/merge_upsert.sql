WITH target AS (
  SELECT product_id, product_name, category, price, _ingestion_timestamp
  FROM (
    SELECT *, row_number() OVER (
        PARTITION BY product_id
        ORDER BY _ingestion_timestamp DESC NULLS LAST, _pipeline_run_id DESC NULLS LAST,
                 product_name DESC NULLS LAST, category DESC NULLS LAST, price DESC NULLS LAST,
                 _source_file DESC NULLS LAST) AS rn
    FROM (SELECT product_id, trim(product_name, ' ') AS product_name, trim(category, ' ') AS category,
                 price, _source_file, _ingestion_timestamp, _pipeline_run_id FROM (SELECT * FROM raw_products WHERE _ingestion_timestamp <= TIMESTAMP '2025-07-01 00:00:00')) s
  ) t WHERE rn = 1
),
delta AS (
  SELECT product_id, product_name, category, price, _ingestion_timestamp
  FROM (
    SELECT *, row_number() OVER (
        PARTITION BY product_id
        ORDER BY _ingestion_timestamp DESC NULLS LAST, _pipeline_run_id DESC NULLS LAST,
                 product_name DESC NULLS LAST, category DESC NULLS LAST, price DESC NULLS LAST,
                 _source_file DESC NULLS LAST) AS rn
    FROM (SELECT product_id, trim(product_name, ' ') AS product_name, trim(category, ' ') AS category,
                 price, _source_file, _ingestion_timestamp, _pipeline_run_id FROM (SELECT * FROM raw_products WHERE _ingestion_timestamp > TIMESTAMP '2025-07-01 00:00:00')) s
  ) t WHERE rn = 1
)
SELECT * FROM target
WHERE product_id IS NULL OR product_id NOT IN (SELECT product_id FROM delta WHERE product_id IS NOT NULL)
UNION ALL SELECT * FROM delta
