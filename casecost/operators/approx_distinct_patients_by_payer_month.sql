WITH lp AS (
    SELECT date_trunc('month', c.executed_at)::DATE AS month, p.name AS payer_name, c.patient_id,
           c.quantity * c.price AS amount
    FROM charges c
    LEFT JOIN service_orders o ON o.order_no = c.order_no AND o.order_series = c.order_series
    LEFT JOIN payers p ON p.payer_id = o.payer_id
    WHERE c.executed_at IS NOT NULL
),
mix AS (
    SELECT month, payer_name, COUNT(*) AS lines, CAST(COALESCE(SUM(amount), 0) AS DECIMAL(24,7)) AS amount,
           COUNT(DISTINCT patient_id) AS patients
    FROM lp GROUP BY month, payer_name
)
SELECT month, payer_name, lines, patients AS patients_approx FROM mix
