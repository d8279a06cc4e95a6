SELECT customer_id,
       trim(first_name, ' ') AS first_name,
       trim(last_name, ' ') AS last_name,
       lower(trim(email, ' ')) AS email,
       trim(country, ' ') AS country,
       created_at, _source_file, _ingestion_timestamp, _pipeline_run_id
FROM raw_customers
