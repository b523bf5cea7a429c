WITH rec AS (
    SELECT s.admission_id, s.patient_id, s.order_series, s.order_no, py.name AS payer_name,
           COALESCE(sv.label, 'SEM PROCEDIMENTO') AS procedure,
           COALESCE(p1.short_name, p2.short_name, 'SEM MÉDICO') AS physician,
           s.started_at, s.ended_at
    FROM surgeries s
    LEFT JOIN payers py ON py.payer_id = s.payer_id
    LEFT JOIN services sv ON sv.service_type = s.service_type AND sv.service_code = s.service_code
    LEFT JOIN providers p1 ON p1.provider_id = s.requester_id
    LEFT JOIN providers p2 ON p2.provider_id = s.performer_id
    WHERE s.started_at >= TIMESTAMP '1900-01-01 00:00:00' AND s.started_at <= TIMESTAMP '2999-12-31 00:00:00'
),
header AS (
    SELECT r.admission_id, r.patient_id, r.order_series, r.order_no,
           MAX(pa.name) AS patient, MAX(r.payer_name) AS payer, MAX(r.procedure) AS procedure,
           MAX(r.physician) AS physician, MIN(r.started_at) AS started_at, MAX(r.ended_at) AS ended_at
    FROM rec r LEFT JOIN patients pa ON pa.patient_id = r.patient_id
    GROUP BY r.admission_id, r.patient_id, r.order_series, r.order_no
),
surgical AS (
    SELECT DISTINCT order_no, order_series, service_code, 1 AS mark
    FROM surgeries WHERE order_no IS NOT NULL AND order_series IS NOT NULL
),
lines AS (
    SELECT c.*, sv.label, c.quantity * c.price AS amount, (k.mark IS NOT NULL) AS is_surgery
    FROM charges c
    LEFT JOIN services sv ON sv.service_type = c.service_type AND sv.service_code = c.service_code
    LEFT JOIN surgical k ON k.order_no = c.order_no AND k.order_series = c.order_series AND k.service_code = c.service_code
    WHERE c.executed_at >= TIMESTAMP '1900-01-01 00:00:00' AND c.executed_at <= TIMESTAMP '2999-12-31 00:00:00'
)
, tagged AS (
    SELECT admission_id, order_no, order_series, service_type, service_code, label, executed_at, 'overnight' AS bucket, amount FROM lines WHERE label = 'PERNOITE' AND amount IS NOT NULL
    UNION ALL SELECT admission_id, order_no, order_series, service_type, service_code, label, executed_at, 'hospital', amount FROM lines WHERE label = 'VALOR HOSPITAL' AND amount IS NOT NULL
    UNION ALL SELECT admission_id, order_no, order_series, service_type, service_code, label, executed_at, 'anesthesia', amount FROM lines WHERE label = 'ANESTESISTA' AND amount IS NOT NULL
    UNION ALL SELECT admission_id, order_no, order_series, service_type, service_code, label, executed_at, 'surgery', amount FROM lines WHERE is_surgery AND amount IS NOT NULL
)
SELECT h.admission_id, h.patient_id, h.order_series, h.order_no, t.service_type, t.service_code, t.label, t.executed_at, t.bucket, t.amount
FROM header h JOIN tagged t ON t.admission_id = h.admission_id AND t.order_no = h.order_no AND t.order_series = h.order_series
