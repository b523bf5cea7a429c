SELECT * FROM charges
