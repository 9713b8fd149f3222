SELECT count(*) FILTER (WHERE processed = false) AS pending FROM chunk_ledger
