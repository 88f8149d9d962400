WITH city_days AS (
    SELECT
        state,
        fetched_at::DATE AS fetch_day,
        avg(temperature) AS mean,
        min(temperature) AS low,
        max(temperature) AS high
    FROM city_facts f
    JOIN state_dim s ON s.id = f.state_id
    JOIN weather_scan USING (lat, lon)
    WHERE temperature IS NOT NULL
    GROUP BY state, f.id, fetch_day
),
state_days AS (
    SELECT
        state,
        fetch_day,
        count(*) AS cities,
        avg(mean) AS avg_weather,
        min(low) AS min_weather,
        max(high) AS max_weather
    FROM city_days
    GROUP BY state, fetch_day
)
SELECT d.*, p.avg_weather AS previous_avg
FROM state_days d
LEFT JOIN state_days p ON p.state = d.state AND p.fetch_day = d.fetch_day - 1
