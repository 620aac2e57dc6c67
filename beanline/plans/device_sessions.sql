-- Sessions per device: a gap of 30 minutes or more starts a new one.
WITH r AS (SELECT DISTINCT id, device_id, recorded_at FROM sensor_readings),
g AS (SELECT *, CASE WHEN lag(recorded_at) OVER (PARTITION BY device_id ORDER BY recorded_at, id) IS NULL
                       OR recorded_at - lag(recorded_at) OVER (PARTITION BY device_id ORDER BY recorded_at, id) >= INTERVAL 30 MINUTE
                     THEN 1 ELSE 0 END AS s FROM r),
n AS (SELECT *, sum(s) OVER (PARTITION BY device_id ORDER BY recorded_at, id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS k FROM g)
SELECT device_id, min(recorded_at) AS session_start, max(recorded_at) + INTERVAL 30 MINUTE AS session_end, count(*) AS readings
FROM n GROUP BY device_id, k
