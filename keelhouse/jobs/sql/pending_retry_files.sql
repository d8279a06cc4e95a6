WITH g AS (
  SELECT file_hash, target_table,
         count(*) FILTER (WHERE status = 'FAILED') AS failures,
         count(*) FILTER (WHERE status = 'SUCCESS') AS successes,
         max(ingestion_timestamp) FILTER (WHERE status = 'FAILED') AS last_failed_at
  FROM ingestion_file_log GROUP BY file_hash, target_table
), last AS (
  SELECT file_hash, target_table, file_name, error_message,
         row_number() OVER (PARTITION BY file_hash, target_table
                            ORDER BY ingestion_timestamp DESC, file_name DESC NULLS LAST, error_message DESC NULLS LAST) AS rn
  FROM ingestion_file_log WHERE status = 'FAILED'
)
SELECT g.file_hash, g.target_table, g.failures, g.last_failed_at, l.file_name, l.error_message AS last_error
FROM g JOIN last l ON g.file_hash = l.file_hash AND g.target_table = l.target_table AND l.rn = 1
WHERE g.failures > 0 AND g.successes = 0
