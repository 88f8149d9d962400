WITH newest AS (
    SELECT *
    FROM weather_scan
    WHERE temperature IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY lat, lon ORDER BY fetched_at DESC, response_id DESC) = 1
)
SELECT id, city, coalesce(temperature, weather) AS weather, fetched_at
FROM city_facts
LEFT JOIN newest USING (lat, lon)
