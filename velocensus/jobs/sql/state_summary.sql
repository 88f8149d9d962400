SELECT state, avg(weather) AS avg_weather, avg(bikes) AS avg_bikes, sum(pop)::BIGINT AS total_pop
FROM city_facts f
JOIN state_dim s ON s.id = f.state_id
GROUP BY state
