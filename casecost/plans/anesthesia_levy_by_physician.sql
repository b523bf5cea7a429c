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
),
buckets AS (
    SELECT admission_id, order_no, order_series,
    CAST(COALESCE(SUM(CASE WHEN label = 'PERNOITE' THEN amount END), 0) AS DECIMAL(24,7)) AS overnight,
    CAST(COALESCE(SUM(CASE WHEN label = 'VALOR HOSPITAL' THEN amount END), 0) AS DECIMAL(24,7)) AS hospital,
    CAST(COALESCE(SUM(CASE WHEN label = 'ANESTESISTA' THEN amount END), 0) AS DECIMAL(24,7)) AS anesthesia,
    CAST(COALESCE(SUM(CASE WHEN is_surgery THEN amount END), 0) AS DECIMAL(24,7)) AS surgery
    FROM lines GROUP BY admission_id, order_no, order_series
)
, names AS (
    SELECT DISTINCT upper(regexp_replace(short_name, '^[\s\x{00A0}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}\x{1680}]+|[\s\x{00A0}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}\x{1680}]+$', '', 'g')) AS name FROM providers WHERE short_name IS NOT NULL
),
cb AS (
    SELECT upper(regexp_replace(h.physician, '^[\s\x{00A0}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}\x{1680}]+|[\s\x{00A0}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}\x{1680}]+$', '', 'g')) AS physician, COALESCE(b.anesthesia, 0) AS anesthesia
    FROM header h
    LEFT JOIN buckets b ON b.admission_id = h.admission_id AND b.order_no = h.order_no AND b.order_series = h.order_series
)
SELECT physician, COUNT(*) AS cases, SUM(anesthesia) AS anesthesia, SUM(anesthesia) * CAST(0.12 AS DECIMAL(3,2)) AS levy
FROM cb WHERE physician IN (SELECT name FROM names) GROUP BY physician
