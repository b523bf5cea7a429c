SELECT s.*, pa.name AS patient_name, py.name AS payer_name, sv.label AS procedure_label
FROM surgeries s
LEFT JOIN patients pa ON pa.patient_id = s.patient_id
LEFT JOIN payers py ON py.payer_id = s.payer_id
LEFT JOIN services sv ON sv.service_type = s.service_type AND sv.service_code = s.service_code
