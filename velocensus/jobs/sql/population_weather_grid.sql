SELECT
    rpad('1', length(pop::VARCHAR)::INTEGER, '0')::BIGINT AS pop_from,
    floor(weather / 10)::BIGINT * 10 AS weather_from,
    count(*) AS cities,
    count(bikes) AS served_cities,
    sum(pop)::BIGINT AS total_pop,
    avg(bikes) AS avg_bikes
FROM city_facts
WHERE pop > 0 AND weather IS NOT NULL
GROUP BY pop_from, weather_from
