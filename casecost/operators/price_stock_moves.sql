SELECT m.*, r.admission_ref, r.patient_id, mt.avg_price
FROM stock_moves m
JOIN stock_requests r ON r.request_series = m.request_series AND r.request_no = m.request_no
JOIN materials mt ON mt.material_id = m.material_id
