SELECT admission_id, patient_id, order_series, order_no, service_code, started_at, ended_at,
       CASE WHEN ended_at IS NULL THEN 'open' WHEN ended_at < started_at THEN 'reversed' ELSE 'zero' END AS issue
FROM surgeries
WHERE started_at >= TIMESTAMP '1900-01-01 00:00:00' AND started_at <= TIMESTAMP '2999-12-31 00:00:00' AND (ended_at IS NULL OR ended_at <= started_at)
