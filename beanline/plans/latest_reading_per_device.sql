-- Valid readings at each device's newest time.
WITH v AS (SELECT id, device_id, recorded_at, temperature, humidity FROM (SELECT DISTINCT * FROM sensor_readings) WHERE temperature IS NOT NULL AND humidity IS NOT NULL AND temperature BETWEEN 0 AND 50 AND humidity BETWEEN 0 AND 100)
SELECT device_id, id, recorded_at, temperature, humidity FROM v
WHERE (device_id, recorded_at) IN (SELECT device_id, max(recorded_at) FROM v GROUP BY device_id)
