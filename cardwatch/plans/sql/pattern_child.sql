WITH chunked AS (
    SELECT *,
           CAST(floor((row_number() OVER (ORDER BY seq) - 1) / 20000) AS BIGINT) AS chunk_id,
           CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amt
    FROM payments
),
rule_rows AS (SELECT * FROM chunked WHERE merchant IS NOT NULL),
pairs AS (
    SELECT chunk_id, customer, merchant, count(*) AS transaction_count, avg(amt) AS avg_amount
    FROM rule_rows GROUP BY chunk_id, customer, merchant
),
child AS (
    SELECT chunk_id, 'PatId2' AS pattern_id, 'CHILD' AS action_type, customer AS customer_name,
           merchant AS merchant_id, CAST(1 AS INTEGER) AS occurrence
    FROM pairs WHERE transaction_count >= 50 AND avg_amount < 30
)
SELECT * FROM child
