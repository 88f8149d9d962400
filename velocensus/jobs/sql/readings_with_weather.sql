WITH measured AS (
    SELECT id AS city_id, fetched_at, arg_max(temperature, response_id) AS degrees
    FROM weather_scan
    JOIN city_facts USING (lat, lon)
    WHERE temperature IS NOT NULL
    GROUP BY id, fetched_at
),
placed AS (
    SELECT reading_id, network_id, station_id, observed_at, free_bikes, city_id
    FROM stream_reading_ingest
    LEFT JOIN network_cities USING (network_id)
)
SELECT
    p.*,
    CASE WHEN fetched_at >= observed_at - INTERVAL 6 HOUR THEN degrees END AS temperature,
    CASE WHEN fetched_at >= observed_at - INTERVAL 6 HOUR THEN fetched_at END AS weather_at
FROM placed p
ASOF LEFT JOIN measured m ON m.city_id = p.city_id AND m.fetched_at <= p.observed_at
