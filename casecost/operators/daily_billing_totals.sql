SELECT CAST(executed_at AS DATE) AS day, service_type, COUNT(*) AS lines,
       CAST(COALESCE(SUM(quantity * price), 0) AS DECIMAL(24,7)) AS amount, COUNT(*) FILTER (WHERE quantity < 0) AS reversal_lines
FROM charges WHERE executed_at IS NOT NULL GROUP BY 1, 2
