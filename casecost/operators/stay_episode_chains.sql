WITH s AS (
    SELECT admission_id, patient_id, admitted_at,
           CASE WHEN discharged_at IS NOT NULL AND discharged_at >= admitted_at THEN discharged_at ELSE admitted_at END AS e
    FROM admissions
),
r AS (
    SELECT *, MAX(e + INTERVAL 24 HOUR) OVER (PARTITION BY patient_id ORDER BY admitted_at, admission_id
                                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach_before
    FROM s
),
g AS (
    SELECT *, CASE WHEN patient_id IS NULL THEN -admission_id - 1 ELSE
              SUM(CASE WHEN reach_before IS NULL OR admitted_at > reach_before THEN 1 ELSE 0 END)
                  OVER (PARTITION BY patient_id ORDER BY admitted_at, admission_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) END AS ep
    FROM r
)
SELECT admission_id, patient_id,
       MIN(admission_id) OVER w AS episode_id, MIN(admitted_at) OVER w AS episode_start,
       MAX(e) OVER w AS episode_end, COUNT(*) OVER w AS stays
FROM g WINDOW w AS (PARTITION BY patient_id, ep)
