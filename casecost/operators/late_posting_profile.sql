WITH late AS (
    SELECT date_trunc('month', c.executed_at)::DATE AS month,
           (epoch_us(c.executed_at) - epoch_us(a.discharged_at)) / 86400000000.0 AS days,
           c.quantity * c.price AS amount
    FROM charges c JOIN admissions a ON a.admission_id = c.admission_id
    WHERE c.executed_at IS NOT NULL AND a.discharged_at IS NOT NULL AND c.executed_at > a.discharged_at
)
SELECT month, COUNT(*) AS late_lines, CAST(COALESCE(SUM(amount), 0) AS DECIMAL(24,7)) AS late_amount,
       COUNT(*) FILTER (WHERE days > 30) AS lines_over_30,
       CAST(COALESCE(SUM(amount) FILTER (WHERE days > 30), 0) AS DECIMAL(24,7)) AS amount_over_30,
       COUNT(*) FILTER (WHERE days > 90) AS lines_over_90,
       CAST(COALESCE(SUM(amount) FILTER (WHERE days > 90), 0) AS DECIMAL(24,7)) AS amount_over_90
FROM late GROUP BY month
