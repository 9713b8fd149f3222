SELECT chunk_id, s3_path, created_at,
       row_number() OVER (ORDER BY created_at ASC NULLS LAST, chunk_id ASC) AS position
FROM chunk_ledger WHERE processed = false
