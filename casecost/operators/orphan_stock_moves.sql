SELECT m.*,
       CASE WHEN r.request_no IS NULL THEN 'no_request' WHEN mt.material_id IS NULL THEN 'no_material' ELSE 'bad_admission_ref' END AS reason
FROM stock_moves m
LEFT JOIN stock_requests r ON r.request_series = m.request_series AND r.request_no = m.request_no
LEFT JOIN materials mt ON mt.material_id = m.material_id
WHERE m.moved_at >= TIMESTAMP '1900-01-01 00:00:00' AND m.moved_at <= TIMESTAMP '2999-12-31 00:00:00' AND m.op_type IN ('S2', 'E4')
  AND (r.request_no IS NULL OR mt.material_id IS NULL OR CASE WHEN regexp_full_match(regexp_replace(r.admission_ref, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(r.admission_ref, '^\s+|\s+$', '', 'g') AS INTEGER) END IS NULL)
