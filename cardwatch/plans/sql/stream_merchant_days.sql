WITH once AS (
    SELECT DISTINCT step, customer, age, gender, zipcodeOri, merchant, zipMerchant, category, amount, fraud
    FROM payments WHERE merchant IS NOT NULL AND step IS NOT NULL
),
priced AS (
    SELECT *, CASE WHEN isfinite(amount) THEN round(amount * 100) / 100 ELSE 0 END AS cents FROM once
)
SELECT merchant AS merchant_id, CAST(floor(step / 24) AS BIGINT) AS day, count(*) AS payments,
       CAST(sum(CAST(coalesce(cents, 0) AS DECIMAL(15, 2))) AS DECIMAL(15, 2)) AS amount,
       count(*) FILTER (fraud = 1) AS fraud_payments,
       CAST(coalesce(sum(CAST(coalesce(cents, 0) AS DECIMAL(15, 2))) FILTER (fraud = 1), 0) AS DECIMAL(15, 2)) AS fraud_amount
FROM priced
GROUP BY merchant, day
