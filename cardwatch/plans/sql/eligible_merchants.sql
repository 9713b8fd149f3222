WITH chunked AS (
    SELECT *,
           CAST(floor((row_number() OVER (ORDER BY seq) - 1) / 20000) AS BIGINT) AS chunk_id,
           CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amt
    FROM payments
),
rule_rows AS (SELECT * FROM chunked WHERE merchant IS NOT NULL),
merchant_chunk AS (
    SELECT chunk_id, merchant, count(*) AS chunk_count FROM rule_rows GROUP BY chunk_id, merchant
),
running AS (
    SELECT chunk_id, merchant, chunk_count,
           sum(chunk_count) OVER (PARTITION BY merchant ORDER BY chunk_id
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS total
    FROM merchant_chunk
),
eligible AS (SELECT chunk_id, merchant, total FROM running WHERE total > 10000)
SELECT chunk_id, merchant AS merchant_id, CAST(total AS BIGINT) AS total_transactions FROM eligible
