WITH surgical AS (
    SELECT DISTINCT order_no, order_series, service_code, 1 AS mark
    FROM surgeries WHERE order_no IS NOT NULL AND order_series IS NOT NULL
)
SELECT c.admission_id, c.patient_id, c.order_series, c.order_no, c.service_type, c.service_code, c.quantity, c.price,
       c.executed_at, c.unit_price, CAST(CASE WHEN k.mark IS NOT NULL THEN 1 ELSE 0 END AS INTEGER) AS is_surgery
FROM charges c
LEFT JOIN surgical k ON k.order_no = c.order_no AND k.order_series = c.order_series AND k.service_code = c.service_code
