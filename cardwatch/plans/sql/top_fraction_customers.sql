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
eligible AS (SELECT chunk_id, merchant, total FROM running WHERE total > 10000),
customer_chunk AS (
    SELECT chunk_id, merchant, customer, count(*) AS cnt FROM rule_rows GROUP BY chunk_id, merchant, customer
),
ranked AS (
    SELECT c.*,
           row_number() OVER (PARTITION BY c.chunk_id, c.merchant
                              ORDER BY c.cnt DESC, c.customer ASC NULLS LAST) AS customer_rank,
           count(*) OVER (PARTITION BY c.chunk_id, c.merchant) AS groups
    FROM customer_chunk c JOIN eligible e ON c.chunk_id = e.chunk_id AND c.merchant = e.merchant
),
top AS (
    SELECT * FROM ranked
    WHERE customer_rank <= greatest(1, floor(CAST(groups AS DOUBLE) * CAST(0.01 AS DOUBLE)))
)
SELECT chunk_id, merchant AS merchant_id, customer, cnt AS count, CAST(customer_rank AS INTEGER) AS customer_rank FROM top
