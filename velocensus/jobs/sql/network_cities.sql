WITH networks AS (
    SELECT network_id, lat, lon
    FROM network_directory_scan
    WHERE country = 'US' AND network_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY network_id ORDER BY fetched_at DESC, poll_id DESC, entry_idx DESC
    ) = 1
),
nearest AS (
    SELECT
        network_id,
        id AS city_id,
        city,
        2 * 6371 * asin(least(1, sqrt(
            sin(radians(f.lat - n.lat) / 2) ^ 2
            + cos(radians(n.lat)) * cos(radians(f.lat)) * sin(radians(f.lon - n.lon) / 2) ^ 2
        ))) AS distance_km
    FROM networks n
    JOIN city_facts f ON f.lat BETWEEN n.lat - 0.1 AND n.lat + 0.1
    WHERE abs(n.lat) <= 90 AND abs(f.lat) <= 90 AND abs(n.lon) <= 180 AND abs(f.lon) <= 180
        AND distance_km <= 10
    QUALIFY row_number() OVER (PARTITION BY network_id ORDER BY distance_km, id) = 1
)
SELECT network_id, city_id, city, distance_km
FROM networks
LEFT JOIN nearest USING (network_id)
