SELECT s.admission_id, s.order_series, s.order_no, s.requester_id, s.performer_id,
       COALESCE(p1.short_name, p2.short_name, 'SEM MÉDICO') AS physician
FROM surgeries s
LEFT JOIN providers p1 ON p1.provider_id = s.requester_id
LEFT JOIN providers p2 ON p2.provider_id = s.performer_id
