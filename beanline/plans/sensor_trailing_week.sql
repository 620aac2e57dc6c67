-- Valid readings of the seven days up to as_of.
WITH v AS (SELECT id, device_id, recorded_at, temperature, humidity FROM (SELECT DISTINCT * FROM sensor_readings) WHERE temperature IS NOT NULL AND humidity IS NOT NULL AND temperature BETWEEN 0 AND 50 AND humidity BETWEEN 0 AND 100)
SELECT * FROM v WHERE recorded_at BETWEEN CAST('${as_of}+00' AS TIMESTAMPTZ) - INTERVAL 7 DAY AND CAST('${as_of}+00' AS TIMESTAMPTZ)
