SELECT min(seq) AS first_seq, max(seq) AS last_seq, count(*) AS copies
FROM payments
GROUP BY step, customer, age, gender, zipcodeOri, merchant, zipMerchant, category, amount, fraud
HAVING count(*) >= 2
