WITH corrected AS (
    SELECT *
    FROM station_readings
    WHERE station_id IS NOT NULL AND observed_at IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY network_id, station_id, observed_at ORDER BY reading_id DESC
    ) = 1
)
SELECT
    network_id,
    station_id,
    observed_at,
    reading_id,
    free_bikes,
    empty_slots,
    coalesce(free_bikes, 0) + coalesce(empty_slots, 0) AS capacity
FROM corrected
