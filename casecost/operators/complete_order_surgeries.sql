SELECT * FROM surgeries WHERE order_no IS NOT NULL AND order_series IS NOT NULL
