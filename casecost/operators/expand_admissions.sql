WITH adm AS (
    SELECT a.admission_id, pa.patient_id, pa.name AS patient, a.admitted_at, a.discharged_at
    FROM admissions a LEFT JOIN patients pa ON pa.patient_id = a.patient_id
    WHERE a.admitted_at >= TIMESTAMP '1900-01-01 00:00:00' AND a.admitted_at <= TIMESTAMP '2999-12-31 00:00:00'
),
expanded AS (
    SELECT a.admission_id, a.patient_id, a.patient, pv.name AS physician, o.procedure_name AS procedure,
           c.unit_price, c.quantity, sv.fee, a.admitted_at, a.discharged_at
    FROM adm a
    LEFT JOIN service_orders o ON o.admission_id = a.admission_id
    LEFT JOIN providers pv ON pv.provider_id = o.provider_id
    LEFT JOIN charges c ON c.admission_id = a.admission_id
    LEFT JOIN services sv ON sv.admission_id = a.admission_id
)
SELECT * FROM expanded
