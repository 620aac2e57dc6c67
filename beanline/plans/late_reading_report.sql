-- Per device: readings, late readings (an earlier-arrived reading is newer) and worst lateness in minutes.
WITH r AS (SELECT DISTINCT id, device_id, recorded_at FROM sensor_readings),
m AS (SELECT *, max(recorded_at) OVER (PARTITION BY device_id ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen FROM r)
SELECT device_id, count(*) AS readings, count(*) FILTER (WHERE seen > recorded_at) AS late,
       CAST(coalesce(max(floor((epoch_us(seen) - epoch_us(recorded_at)) / 60000000.0)) FILTER (WHERE seen > recorded_at), 0) AS BIGINT) AS max_lateness_minutes
FROM m GROUP BY device_id
