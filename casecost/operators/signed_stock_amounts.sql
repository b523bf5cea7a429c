SELECT m.request_series, m.request_no, m.material_id, m.op_type, m.quantity, mt.avg_price,
       CASE WHEN m.op_type = 'S2' THEN m.quantity * mt.avg_price WHEN m.op_type = 'E4' THEN -(m.quantity * mt.avg_price) ELSE 0 END AS amount
FROM stock_moves m LEFT JOIN materials mt ON mt.material_id = m.material_id
