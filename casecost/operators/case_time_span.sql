SELECT admission_id, patient_id, order_series, order_no, MIN(started_at) AS started_at, MAX(ended_at) AS ended_at,
       (epoch_us(MAX(ended_at)) - epoch_us(MIN(started_at))) / 3600000000.0 AS hours
FROM surgeries WHERE started_at >= TIMESTAMP '1900-01-01 00:00:00' AND started_at <= TIMESTAMP '2999-12-31 00:00:00'
GROUP BY admission_id, patient_id, order_series, order_no
