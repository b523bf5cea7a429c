SELECT request_series, request_no, admission_ref, CASE WHEN regexp_full_match(regexp_replace(admission_ref, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(admission_ref, '^\s+|\s+$', '', 'g') AS INTEGER) END AS admission_id FROM stock_requests
