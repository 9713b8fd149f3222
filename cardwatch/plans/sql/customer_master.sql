WITH clean AS (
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
),
named AS (SELECT * FROM clean WHERE customer IS NOT NULL),
genders AS (
    SELECT customer, gender, row_number() OVER (PARTITION BY customer ORDER BY count(*) DESC, max(seq) DESC) AS place
    FROM named WHERE gender <> 'U' GROUP BY customer, gender
),
ages AS (
    SELECT customer, age, row_number() OVER (PARTITION BY customer ORDER BY count(*) DESC, max(seq) DESC) AS place
    FROM named WHERE age <> 'U' GROUP BY customer, age
),
zips AS (
    SELECT customer, zipcodeOri, row_number() OVER (PARTITION BY customer ORDER BY count(*) DESC, max(seq) DESC) AS place
    FROM named WHERE zipcodeOri IS NOT NULL GROUP BY customer, zipcodeOri
)
SELECT n.customer, any_value(g.gender) AS gender, any_value(a.age) AS age, any_value(z.zipcodeOri) AS zipcode,
       count(*) AS payments, min(step) AS first_step, max(step) AS last_step
FROM named n
LEFT JOIN genders g ON g.customer = n.customer AND g.place = 1
LEFT JOIN ages a ON a.customer = n.customer AND a.place = 1
LEFT JOIN zips z ON z.customer = n.customer AND z.place = 1
GROUP BY n.customer
