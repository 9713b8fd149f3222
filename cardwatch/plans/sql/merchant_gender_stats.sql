SELECT merchant AS merchant_id,
       count(DISTINCT CASE WHEN gender = 'M' THEN customer END) AS male_customers,
       count(DISTINCT CASE WHEN gender = 'F' THEN customer END) AS female_customers
FROM payments WHERE merchant IS NOT NULL GROUP BY merchant
