SELECT Source, Target, CASE WHEN isnan(Weight) THEN NULL ELSE Weight END AS Weight,
       typeTrans, fraud
FROM customer_importance
