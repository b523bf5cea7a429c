SELECT c.admission_id, c.patient_id, c.order_series, c.order_no, c.service_type, c.service_code, c.quantity, c.price,
       c.executed_at, c.unit_price, sv.label
FROM charges c LEFT JOIN services sv ON sv.service_type = c.service_type AND sv.service_code = c.service_code
