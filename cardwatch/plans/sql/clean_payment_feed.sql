WITH trimmed AS (
    SELECT seq, step, fraud,
           upper(nullif(trim(customer, ' '''), '')) AS customer,
           nullif(trim(age, ' '''), '') AS age,
           upper(nullif(trim(gender, ' '''), '')) AS gender,
           nullif(trim(zipcodeOri, ' '''), '') AS zipcodeOri,
           upper(nullif(trim(merchant, ' '''), '')) AS merchant,
           nullif(trim(zipMerchant, ' '''), '') AS zipMerchant,
           nullif(trim(category, ' '''), '') AS category,
           CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount
    FROM payments
)
SELECT min(seq) AS seq, step, customer, age, gender, zipcodeOri, merchant, zipMerchant, category, amount, fraud
FROM trimmed WHERE merchant IS NOT NULL
GROUP BY step, customer, age, gender, zipcodeOri, merchant, zipMerchant, category, amount, fraud
