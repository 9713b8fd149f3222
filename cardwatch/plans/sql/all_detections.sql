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
),
importance AS (
    SELECT Source, Target, CASE WHEN isnan(Weight) THEN NULL ELSE Weight END AS Weight
    FROM customer_importance
),
matched AS (
    SELECT t.chunk_id, t.merchant, i.Source, i.Target, i.Weight
    FROM top t JOIN importance i ON i.Source = t.customer
),
bottom AS (
    SELECT * FROM (
        SELECT m.*,
               row_number() OVER (PARTITION BY chunk_id, merchant
                                  ORDER BY Weight ASC NULLS FIRST, Source ASC) AS weight_rank,
               count(*) OVER (PARTITION BY chunk_id, merchant) AS pool
        FROM matched m
    ) WHERE weight_rank <= greatest(1, floor(CAST(pool AS DOUBLE) * CAST(0.01 AS DOUBLE)))
),
upgrade AS (
    SELECT chunk_id, 'PatId1' AS pattern_id, 'UPGRADE' AS action_type, Source AS customer_name,
           merchant AS merchant_id,
           CAST(row_number() OVER (PARTITION BY chunk_id, merchant, Source ORDER BY weight_rank) AS INTEGER)
               AS occurrence
    FROM bottom WHERE Source IS NOT NULL AND Source <> ''
),
pairs AS (
    SELECT chunk_id, customer, merchant, count(*) AS transaction_count, avg(amt) AS avg_amount
    FROM rule_rows GROUP BY chunk_id, customer, merchant
),
child AS (
    SELECT chunk_id, 'PatId2' AS pattern_id, 'CHILD' AS action_type, customer AS customer_name,
           merchant AS merchant_id, CAST(1 AS INTEGER) AS occurrence
    FROM pairs WHERE transaction_count >= 50 AND avg_amount < 30
),
genders AS (
    SELECT chunk_id, merchant,
           count(DISTINCT CASE WHEN gender = 'M' THEN customer END) AS male_count,
           count(DISTINCT CASE WHEN gender = 'F' THEN customer END) AS female_count
    FROM rule_rows GROUP BY chunk_id, merchant
),
gap AS (
    SELECT chunk_id, 'PatId3' AS pattern_id, 'DEI-NEEDED' AS action_type, '' AS customer_name,
           merchant AS merchant_id, CAST(1 AS INTEGER) AS occurrence
    FROM genders WHERE female_count > 100 AND female_count < male_count
),
detections AS (
    SELECT * FROM upgrade UNION ALL SELECT * FROM child UNION ALL SELECT * FROM gap
)
SELECT * FROM detections
