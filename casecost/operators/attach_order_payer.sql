SELECT c.admission_id, c.patient_id, c.order_series, c.order_no, c.service_type, c.service_code, c.quantity, c.price,
       sv.label, o.payer_id, p.name AS payer_name
FROM charges c
JOIN services sv ON sv.service_type = c.service_type AND sv.service_code = c.service_code
JOIN service_orders o ON o.order_no = c.order_no AND o.order_series = c.order_series
JOIN payers p ON p.payer_id = o.payer_id
