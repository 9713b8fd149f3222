SELECT y_start_time, detection_time, pattern_id, action_type, customer_name, merchant_id,
       list_sort(list(detection_id)) AS detection_ids
FROM pattern_detections
GROUP BY y_start_time, detection_time, pattern_id, action_type, customer_name, merchant_id
HAVING NOT coalesce(bool_or(processed), false)
