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
)
SELECT admission_id, patient_id, order_series, order_no, patient, payer, procedure, physician FROM header
