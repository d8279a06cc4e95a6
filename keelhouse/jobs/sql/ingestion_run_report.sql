SELECT pipeline_run_id, target_table,
       count(*) FILTER (WHERE status = 'SUCCESS') AS files_succeeded,
       count(*) FILTER (WHERE status = 'FAILED') AS files_failed,
       coalesce(sum(rows_loaded) FILTER (WHERE status = 'SUCCESS'), 0) AS rows_loaded,
       min(ingestion_timestamp) AS first_at, max(ingestion_timestamp) AS last_at
FROM ingestion_file_log GROUP BY pipeline_run_id, target_table
