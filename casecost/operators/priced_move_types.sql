SELECT * FROM stock_moves WHERE op_type IN ('S2', 'E4')
