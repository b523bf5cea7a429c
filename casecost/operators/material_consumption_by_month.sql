SELECT date_trunc('month', m.moved_at)::DATE AS month, m.material_id,
       CAST(COALESCE(SUM(CASE WHEN m.op_type = 'S2' THEN m.quantity END), 0) AS DECIMAL(22,3)) AS issued,
       CAST(COALESCE(SUM(CASE WHEN m.op_type = 'E4' THEN m.quantity END), 0) AS DECIMAL(22,3)) AS returned,
       CAST(COALESCE(SUM(CASE WHEN m.op_type = 'S2' THEN m.quantity * mt.avg_price ELSE -(m.quantity * mt.avg_price) END), 0) AS DECIMAL(24,7)) AS net_value
FROM stock_moves m JOIN materials mt ON mt.material_id = m.material_id
WHERE m.moved_at IS NOT NULL AND m.op_type IN ('S2', 'E4')
GROUP BY 1, 2
