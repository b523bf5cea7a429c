SELECT c.admission_id, c.order_series, c.order_no, COUNT(*) AS lines, CAST(SUM(c.quantity * c.price) AS DECIMAL(24,7)) AS amount
FROM charges c
WHERE c.executed_at >= TIMESTAMP '1900-01-01 00:00:00' AND c.executed_at <= TIMESTAMP '2999-12-31 00:00:00'
  AND NOT EXISTS (SELECT 1 FROM surgeries s WHERE s.started_at >= TIMESTAMP '1900-01-01 00:00:00' AND s.started_at <= TIMESTAMP '2999-12-31 00:00:00' AND s.admission_id = c.admission_id
                  AND s.order_no = c.order_no AND s.order_series = c.order_series)
GROUP BY c.admission_id, c.order_series, c.order_no
