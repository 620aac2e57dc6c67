-- Every reading once with the first failing range rule.
WITH r AS (SELECT DISTINCT * FROM sensor_readings),
c AS (SELECT *, CASE WHEN temperature IS NULL OR humidity IS NULL THEN 'missing value'
                     WHEN temperature < 0 OR temperature > 50 THEN 'temperature out of range'
                     WHEN humidity < 0 OR humidity > 100 THEN 'humidity out of range' END AS reason FROM r)
SELECT id, device_id, recorded_at, temperature, humidity, reason IS NULL AS valid, reason FROM c
