SELECT c.admission_id, c.order_series, c.order_no, c.service_code, c.executed_at, a.discharged_at,
       (epoch_us(c.executed_at) - epoch_us(a.discharged_at)) / 86400000000.0 AS days_late
FROM charges c JOIN admissions a ON a.admission_id = c.admission_id
WHERE a.discharged_at IS NOT NULL AND c.executed_at > a.discharged_at + INTERVAL 720 HOUR
