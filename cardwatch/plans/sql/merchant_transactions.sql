WITH chunked AS (
    SELECT *,
           CAST(floor((row_number() OVER (ORDER BY seq) - 1) / 20000) AS BIGINT) AS chunk_id,
           CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amt
    FROM payments
),
rule_rows AS (SELECT * FROM chunked WHERE merchant IS NOT NULL),
busiest AS (
    SELECT merchant FROM rule_rows GROUP BY merchant ORDER BY count(*) DESC, merchant ASC LIMIT 1
)
SELECT seq, chunk_id, step, customer, age, gender, zipcodeOri, zipMerchant, category, amount, fraud
FROM chunked WHERE merchant = (SELECT merchant FROM busiest)
