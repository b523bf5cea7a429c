SELECT * FROM charges WHERE executed_at >= TIMESTAMP '1900-01-01 00:00:00' AND executed_at <= TIMESTAMP '2999-12-31 00:00:00'
