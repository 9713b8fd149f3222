WITH chunked AS (
    SELECT *,
           CAST(floor((row_number() OVER (ORDER BY seq) - 1) / 20000) AS BIGINT) AS chunk_id,
           CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amt
    FROM payments
),
rule_rows AS (SELECT * FROM chunked WHERE merchant IS NOT NULL)
SELECT chunk_id, count(*) AS rows, count(*) FILTER (WHERE merchant IS NULL) AS rejected_rows,
       count(*) FILTER (WHERE customer IS NULL) AS null_customer_rows,
       count(*) FILTER (WHERE amt IS NULL) AS missing_amount_rows,
       count(DISTINCT merchant) AS merchants, count(DISTINCT customer) AS customers,
       min(seq) AS min_seq, max(seq) AS max_seq
FROM chunked GROUP BY chunk_id
