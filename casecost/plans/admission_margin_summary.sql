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
),
m1 AS (
    SELECT *, CAST(COALESCE(unit_price, 0) * COALESCE(quantity, 0) AS DECIMAL(38,7)) AS material_cost,
           CAST(COALESCE(fee, 0) AS DECIMAL(38,7)) AS physician_fee,
           (epoch_us(discharged_at) - epoch_us(admitted_at)) / 3600000000.0 AS stay_hours
    FROM expanded
),
margin AS (
    SELECT admission_id, patient_id, patient, physician, procedure, material_cost, physician_fee, admitted_at, discharged_at, stay_hours,
           CAST(5000 AS DECIMAL(38,7)) AS hospital_fee, CAST(1500 AS DECIMAL(38,7)) AS anesthetist,
           CAST(2000 AS DECIMAL(38,7)) AS implants, CAST(100 AS DECIMAL(38,7)) AS hygiene_fee, CAST(500 AS DECIMAL(38,7)) AS taxes,
           CAST(material_cost + 9100 AS DECIMAL(38,7)) AS total_cost,
           CAST(physician_fee + 5000 AS DECIMAL(38,7)) AS total_revenue,
           CAST(physician_fee + 5000 - (material_cost + 9100) AS DECIMAL(38,7)) AS profit,
           CASE WHEN stay_hours <> 0 THEN CAST(physician_fee + 5000 - (material_cost + 9100) AS DOUBLE) / stay_hours END AS profit_per_hour
    FROM m1
)
SELECT admission_id, COUNT(*) AS rows, SUM(material_cost) AS material_cost, SUM(profit) AS profit, MAX(stay_hours) AS stay_hours
FROM margin GROUP BY admission_id
