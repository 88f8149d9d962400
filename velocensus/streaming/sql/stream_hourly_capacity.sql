WITH last_readings AS (
    SELECT *, date_trunc('hour', observed_at) AS hour_start
    FROM stream_reading_ingest
    QUALIFY observed_at = max(observed_at) OVER (PARTITION BY network_id, station_id, hour_start)
)
SELECT
    network_id,
    hour_start,
    count(*) AS stations,
    sum(coalesce(free_bikes, 0))::BIGINT AS free_bikes,
    sum(capacity)::BIGINT AS capacity
FROM last_readings
GROUP BY network_id, hour_start
