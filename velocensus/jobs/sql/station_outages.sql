WITH corrected AS (
    SELECT *
    FROM station_readings
    WHERE station_id IS NOT NULL AND observed_at IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY network_id, station_id, observed_at ORDER BY reading_id DESC
    ) = 1
),
assessed AS (
    SELECT *, CASE WHEN free_bikes = 0 THEN 'empty' WHEN empty_slots = 0 THEN 'full' END AS kind
    FROM corrected
),
placed AS (
    SELECT
        *,
        lead(observed_at) OVER station AS next_at,
        row_number() OVER station - row_number() OVER station_kind AS run
    FROM assessed
    WINDOW
        station AS (PARTITION BY network_id, station_id ORDER BY observed_at),
        station_kind AS (PARTITION BY network_id, station_id, kind ORDER BY observed_at)
)
SELECT
    network_id,
    station_id,
    min(observed_at) AS started_at,
    last(next_at ORDER BY observed_at) AS ended_at,
    kind,
    count(*) AS readings
FROM placed
WHERE kind IS NOT NULL
GROUP BY network_id, station_id, kind, run
