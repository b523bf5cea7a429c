SELECT service_type, service_code, COUNT(*) AS lines_approx
FROM charges GROUP BY service_type, service_code
HAVING COUNT(*) >= 0.01 * (SELECT COUNT(*) FROM charges)
