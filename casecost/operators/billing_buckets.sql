WITH surgical AS (
    SELECT DISTINCT order_no, order_series, service_code, 1 AS mark
    FROM surgeries WHERE order_no IS NOT NULL AND order_series IS NOT NULL
),
lines AS (
    SELECT c.*, sv.label, c.quantity * c.price AS amount, (k.mark IS NOT NULL) AS is_surgery
    FROM charges c
    LEFT JOIN services sv ON sv.service_type = c.service_type AND sv.service_code = c.service_code
    LEFT JOIN surgical k ON k.order_no = c.order_no AND k.order_series = c.order_series AND k.service_code = c.service_code
    WHERE c.executed_at >= TIMESTAMP '1900-01-01 00:00:00' AND c.executed_at <= TIMESTAMP '2999-12-31 00:00:00'
),
buckets AS (
    SELECT admission_id, order_no, order_series,
    CAST(COALESCE(SUM(CASE WHEN label = 'PERNOITE' THEN amount END), 0) AS DECIMAL(24,7)) AS overnight,
    CAST(COALESCE(SUM(CASE WHEN label = 'VALOR HOSPITAL' THEN amount END), 0) AS DECIMAL(24,7)) AS hospital,
    CAST(COALESCE(SUM(CASE WHEN label = 'ANESTESISTA' THEN amount END), 0) AS DECIMAL(24,7)) AS anesthesia,
    CAST(COALESCE(SUM(CASE WHEN is_surgery THEN amount END), 0) AS DECIMAL(24,7)) AS surgery
    FROM lines GROUP BY admission_id, order_no, order_series
)
SELECT * FROM buckets
