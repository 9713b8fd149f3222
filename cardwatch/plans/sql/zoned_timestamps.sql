SELECT detection_id,
       strftime(timezone('Asia/Kolkata', y_start_time), '%Y-%m-%d %H:%M:%S.%f') || '+05:30' AS y_start_text,
       strftime(timezone('Asia/Kolkata', detection_time), '%Y-%m-%d %H:%M:%S.%f') || '+05:30' AS detection_text
FROM pattern_detections
