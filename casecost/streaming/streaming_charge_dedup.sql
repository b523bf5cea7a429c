SELECT DISTINCT * FROM charges
