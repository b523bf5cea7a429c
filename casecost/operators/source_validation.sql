SELECT 'surgeries' AS table_name, (SELECT COUNT(*) FROM surgeries) AS row_count,
       (SELECT COUNT(*) FROM surgeries) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM surgeries)) AS repeated_rows,
       (SELECT COUNT(*) FROM surgeries WHERE admission_id IS NULL OR order_series IS NULL OR order_no IS NULL) AS null_key_rows,
       0 AS conflicting_key_rows
UNION ALL
SELECT 'charges' AS table_name, (SELECT COUNT(*) FROM charges) AS row_count,
       (SELECT COUNT(*) FROM charges) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM charges)) AS repeated_rows,
       (SELECT COUNT(*) FROM charges WHERE admission_id IS NULL OR order_series IS NULL OR order_no IS NULL) AS null_key_rows,
       0 AS conflicting_key_rows
UNION ALL
SELECT 'services' AS table_name, (SELECT COUNT(*) FROM services) AS row_count,
       (SELECT COUNT(*) FROM services) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM services)) AS repeated_rows,
       (SELECT COUNT(*) FROM services WHERE service_type IS NULL OR service_code IS NULL) AS null_key_rows,
       (SELECT COUNT(*) FROM services x WHERE (service_type, service_code) IN (
            SELECT (service_type, service_code) FROM (SELECT DISTINCT * FROM services) d WHERE NOT (service_type IS NULL OR service_code IS NULL) GROUP BY service_type, service_code HAVING COUNT(*) > 1)) AS conflicting_key_rows
UNION ALL
SELECT 'service_orders' AS table_name, (SELECT COUNT(*) FROM service_orders) AS row_count,
       (SELECT COUNT(*) FROM service_orders) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM service_orders)) AS repeated_rows,
       (SELECT COUNT(*) FROM service_orders WHERE order_series IS NULL OR order_no IS NULL) AS null_key_rows,
       (SELECT COUNT(*) FROM service_orders x WHERE (order_series, order_no) IN (
            SELECT (order_series, order_no) FROM (SELECT DISTINCT * FROM service_orders) d WHERE NOT (order_series IS NULL OR order_no IS NULL) GROUP BY order_series, order_no HAVING COUNT(*) > 1)) AS conflicting_key_rows
UNION ALL
SELECT 'stock_moves' AS table_name, (SELECT COUNT(*) FROM stock_moves) AS row_count,
       (SELECT COUNT(*) FROM stock_moves) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM stock_moves)) AS repeated_rows,
       (SELECT COUNT(*) FROM stock_moves WHERE request_series IS NULL OR request_no IS NULL) AS null_key_rows,
       0 AS conflicting_key_rows
UNION ALL
SELECT 'stock_requests' AS table_name, (SELECT COUNT(*) FROM stock_requests) AS row_count,
       (SELECT COUNT(*) FROM stock_requests) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM stock_requests)) AS repeated_rows,
       (SELECT COUNT(*) FROM stock_requests WHERE request_series IS NULL OR request_no IS NULL) AS null_key_rows,
       (SELECT COUNT(*) FROM stock_requests x WHERE (request_series, request_no) IN (
            SELECT (request_series, request_no) FROM (SELECT DISTINCT * FROM stock_requests) d WHERE NOT (request_series IS NULL OR request_no IS NULL) GROUP BY request_series, request_no HAVING COUNT(*) > 1)) AS conflicting_key_rows
UNION ALL
SELECT 'materials' AS table_name, (SELECT COUNT(*) FROM materials) AS row_count,
       (SELECT COUNT(*) FROM materials) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM materials)) AS repeated_rows,
       (SELECT COUNT(*) FROM materials WHERE material_id IS NULL) AS null_key_rows,
       (SELECT COUNT(*) FROM materials x WHERE (material_id) IN (
            SELECT (material_id) FROM (SELECT DISTINCT * FROM materials) d WHERE NOT (material_id IS NULL) GROUP BY material_id HAVING COUNT(*) > 1)) AS conflicting_key_rows
UNION ALL
SELECT 'payers' AS table_name, (SELECT COUNT(*) FROM payers) AS row_count,
       (SELECT COUNT(*) FROM payers) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM payers)) AS repeated_rows,
       (SELECT COUNT(*) FROM payers WHERE payer_id IS NULL) AS null_key_rows,
       (SELECT COUNT(*) FROM payers x WHERE (payer_id) IN (
            SELECT (payer_id) FROM (SELECT DISTINCT * FROM payers) d WHERE NOT (payer_id IS NULL) GROUP BY payer_id HAVING COUNT(*) > 1)) AS conflicting_key_rows
UNION ALL
SELECT 'patients' AS table_name, (SELECT COUNT(*) FROM patients) AS row_count,
       (SELECT COUNT(*) FROM patients) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM patients)) AS repeated_rows,
       (SELECT COUNT(*) FROM patients WHERE patient_id IS NULL) AS null_key_rows,
       (SELECT COUNT(*) FROM patients x WHERE (patient_id) IN (
            SELECT (patient_id) FROM (SELECT DISTINCT * FROM patients) d WHERE NOT (patient_id IS NULL) GROUP BY patient_id HAVING COUNT(*) > 1)) AS conflicting_key_rows
UNION ALL
SELECT 'providers' AS table_name, (SELECT COUNT(*) FROM providers) AS row_count,
       (SELECT COUNT(*) FROM providers) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM providers)) AS repeated_rows,
       (SELECT COUNT(*) FROM providers WHERE provider_id IS NULL) AS null_key_rows,
       (SELECT COUNT(*) FROM providers x WHERE (provider_id) IN (
            SELECT (provider_id) FROM (SELECT DISTINCT * FROM providers) d WHERE NOT (provider_id IS NULL) GROUP BY provider_id HAVING COUNT(*) > 1)) AS conflicting_key_rows
UNION ALL
SELECT 'admissions' AS table_name, (SELECT COUNT(*) FROM admissions) AS row_count,
       (SELECT COUNT(*) FROM admissions) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM admissions)) AS repeated_rows,
       (SELECT COUNT(*) FROM admissions WHERE admission_id IS NULL) AS null_key_rows,
       (SELECT COUNT(*) FROM admissions x WHERE (admission_id) IN (
            SELECT (admission_id) FROM (SELECT DISTINCT * FROM admissions) d WHERE NOT (admission_id IS NULL) GROUP BY admission_id HAVING COUNT(*) > 1)) AS conflicting_key_rows
