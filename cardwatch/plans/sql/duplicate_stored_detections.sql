SELECT y_start_time, detection_time, pattern_id, action_type, customer_name, merchant_id,
       count(*) AS copies, list_sort(list(detection_id)) AS detection_ids
FROM pattern_detections
GROUP BY y_start_time, detection_time, pattern_id, action_type, customer_name, merchant_id
HAVING count(*) >= 2
