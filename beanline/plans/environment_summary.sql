-- Per device over the period: readings and rounded temperature/humidity statistics.
WITH v AS (SELECT id, device_id, recorded_at, temperature, humidity FROM (SELECT DISTINCT * FROM sensor_readings) WHERE temperature IS NOT NULL AND humidity IS NOT NULL AND temperature BETWEEN 0 AND 50 AND humidity BETWEEN 0 AND 100)
SELECT device_id, count(*) AS readings,
       CAST(round(CAST(avg(temperature) AS DECIMAL(38, 10)), 1) AS DOUBLE) AS avg_temperature, CAST(round(CAST(min(temperature) AS DECIMAL(38, 10)), 1) AS DOUBLE) AS min_temperature, CAST(round(CAST(max(temperature) AS DECIMAL(38, 10)), 1) AS DOUBLE) AS max_temperature,
       CAST(round(CAST(avg(humidity) AS DECIMAL(38, 10)), 1) AS DOUBLE) AS avg_humidity, CAST(round(CAST(min(humidity) AS DECIMAL(38, 10)), 1) AS DOUBLE) AS min_humidity, CAST(round(CAST(max(humidity) AS DECIMAL(38, 10)), 1) AS DOUBLE) AS max_humidity
FROM v WHERE recorded_at BETWEEN CAST('${start}+00' AS TIMESTAMPTZ) AND CAST('${end}+00' AS TIMESTAMPTZ)
GROUP BY device_id
