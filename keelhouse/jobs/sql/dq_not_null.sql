SELECT customer_id FROM (
SELECT customer_id, first_name, last_name, email, country, created_at
FROM (
  SELECT *, row_number() OVER (
      PARTITION BY customer_id
      ORDER BY _ingestion_timestamp DESC NULLS LAST, _pipeline_run_id DESC NULLS LAST,
               first_name DESC NULLS LAST, last_name DESC NULLS LAST, email DESC NULLS LAST,
               country DESC NULLS LAST, created_at DESC NULLS LAST, _source_file DESC NULLS LAST) AS rn
  FROM (SELECT customer_id, trim(first_name, ' ') AS first_name, trim(last_name, ' ') AS last_name,
               lower(trim(email, ' ')) AS email, trim(country, ' ') AS country, created_at,
               _source_file, _ingestion_timestamp, _pipeline_run_id
        FROM raw_customers) s
) t
WHERE rn = 1
) d WHERE email IS NULL
