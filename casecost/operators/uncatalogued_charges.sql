SELECT c.service_type, c.service_code, COUNT(*) AS lines, CAST(SUM(c.quantity * c.price) AS DECIMAL(24,7)) AS amount,
       MIN(c.executed_at) AS first_executed_at, MAX(c.executed_at) AS last_executed_at
FROM charges c
WHERE NOT EXISTS (SELECT 1 FROM services sv WHERE sv.service_type = c.service_type AND sv.service_code = c.service_code)
GROUP BY c.service_type, c.service_code
