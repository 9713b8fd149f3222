WITH chunked AS (
    SELECT *,
           CAST(floor((row_number() OVER (ORDER BY seq) - 1) / 20000) AS BIGINT) AS chunk_id,
           CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amt
    FROM payments
),
rule_rows AS (SELECT * FROM chunked WHERE merchant IS NOT NULL),
genders AS (
    SELECT chunk_id, merchant,
           count(DISTINCT CASE WHEN gender = 'M' THEN customer END) AS male_count,
           count(DISTINCT CASE WHEN gender = 'F' THEN customer END) AS female_count
    FROM rule_rows GROUP BY chunk_id, merchant
)
SELECT * FROM genders
