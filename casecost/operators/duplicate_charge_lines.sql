SELECT admission_id, patient_id, order_series, order_no, service_type, service_code, quantity, price, executed_at, unit_price,
       COUNT(*) AS copies
FROM charges GROUP BY ALL HAVING COUNT(*) >= 2
