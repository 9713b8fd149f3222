WITH named AS (SELECT * FROM payments WHERE step IS NOT NULL AND customer <> ''),
frauds AS (SELECT customer, min(step) AS first_fraud FROM named WHERE fraud = 1 GROUP BY customer)
SELECT merchant AS merchant_id, count(DISTINCT n.customer) AS customers,
       count(DISTINCT CASE WHEN first_fraud - step <= 168 THEN n.customer END) AS defrauded
FROM named n LEFT JOIN frauds f ON f.customer = n.customer
WHERE merchant IS NOT NULL AND (first_fraud IS NULL OR step < first_fraud)
GROUP BY merchant
