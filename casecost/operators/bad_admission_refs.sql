WITH p AS (SELECT *, CASE WHEN regexp_full_match(regexp_replace(admission_ref, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(admission_ref, '^\s+|\s+$', '', 'g') AS INTEGER) END AS adm FROM stock_requests)
SELECT p.request_series, p.request_no, p.admission_ref, p.patient_id,
       CASE WHEN p.adm IS NULL THEN 'unparseable' ELSE 'unknown_admission' END AS reason
FROM p WHERE p.adm IS NULL OR NOT EXISTS (SELECT 1 FROM admissions a WHERE a.admission_id = p.adm)
