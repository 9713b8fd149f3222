SELECT key, size_bytes, last_modified FROM chunk_objects o
WHERE NOT EXISTS (SELECT 1 FROM chunk_ledger l WHERE l.processed = true AND l.s3_path = o.key)
