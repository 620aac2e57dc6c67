-- Per device and local day: readings, rounded averages, minima and maxima.
WITH v AS (SELECT id, device_id, recorded_at, temperature, humidity FROM (SELECT DISTINCT * FROM sensor_readings) WHERE temperature IS NOT NULL AND humidity IS NOT NULL AND temperature BETWEEN 0 AND 50 AND humidity BETWEEN 0 AND 100)
SELECT device_id, CAST(timezone('UTC', recorded_at) + INTERVAL 8 HOUR AS DATE) AS day, count(*) AS readings,
       CAST(round(CAST(avg(temperature) AS DECIMAL(38, 10)), 1) AS DOUBLE) AS avg_temperature, min(temperature) AS min_temperature, max(temperature) AS max_temperature,
       CAST(round(CAST(avg(humidity) AS DECIMAL(38, 10)), 1) AS DOUBLE) AS avg_humidity, min(humidity) AS min_humidity, max(humidity) AS max_humidity
FROM v GROUP BY 1, 2
