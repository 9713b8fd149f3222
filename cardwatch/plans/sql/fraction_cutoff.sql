WITH chunked AS (
    SELECT *,
           CAST(floor((row_number() OVER (ORDER BY seq) - 1) / 20000) AS BIGINT) AS chunk_id,
           CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amt
    FROM payments
),
rule_rows AS (SELECT * FROM chunked WHERE merchant IS NOT NULL)
SELECT chunk_id, merchant AS merchant_id, count(*) AS customer_groups,
       CAST(greatest(1, floor(CAST(count(*) AS DOUBLE) * CAST(0.01 AS DOUBLE))) AS BIGINT) AS top_k
FROM (SELECT DISTINCT chunk_id, merchant, customer FROM rule_rows) GROUP BY chunk_id, merchant
