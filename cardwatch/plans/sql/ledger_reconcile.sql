SELECT coalesce(o.key, l.s3_path) AS key, l.chunk_id,
       CASE WHEN o.key IS NOT NULL AND l.chunk_id IS NOT NULL THEN 'matched'
            WHEN o.key IS NOT NULL THEN 'unregistered'
            WHEN l.s3_path IS NULL THEN 'no_path'
            ELSE 'missing_object' END AS status,
       l.processed, o.size_bytes
FROM chunk_objects o FULL OUTER JOIN chunk_ledger l ON o.key = l.s3_path
