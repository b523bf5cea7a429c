SELECT c.*,
       CASE WHEN c.admission_id IS NULL THEN 'null_admission' WHEN c.quantity IS NULL THEN 'null_quantity'
            WHEN c.price IS NULL THEN 'null_price' WHEN c.executed_at IS NULL THEN 'null_executed_at'
            WHEN NOT EXISTS (SELECT 1 FROM services sv WHERE sv.service_type = c.service_type AND sv.service_code = c.service_code) THEN 'unknown_service'
            WHEN NOT EXISTS (SELECT 1 FROM service_orders o WHERE o.order_series = c.order_series AND o.order_no = c.order_no) THEN 'unknown_order'
       END AS reason
FROM charges c
