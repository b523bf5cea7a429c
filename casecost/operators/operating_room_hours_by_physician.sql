WITH rec AS (
    SELECT date_trunc('month', s.started_at)::DATE AS month, s.admission_id, s.patient_id, s.order_series, s.order_no,
           COALESCE(p1.short_name, p2.short_name, 'SEM MÉDICO') AS physician, s.started_at, s.ended_at
    FROM surgeries s
    LEFT JOIN providers p1 ON p1.provider_id = s.requester_id
    LEFT JOIN providers p2 ON p2.provider_id = s.performer_id
),
cases AS (
    SELECT month, MAX(physician) AS physician, MIN(started_at) AS started_at, MAX(ended_at) AS ended_at
    FROM rec GROUP BY month, admission_id, patient_id, order_series, order_no
)
SELECT month, physician, COUNT(*) AS cases,
       COALESCE(SUM((epoch_us(ended_at) - epoch_us(started_at)) / 3600000000.0), 0.0) AS hours,
       COUNT(*) FILTER (WHERE ended_at IS NULL) AS open_cases
FROM cases GROUP BY month, physician
