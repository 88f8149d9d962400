SELECT
    min(id) AS id,
    city,
    state_id,
    arg_max(lon, id) FILTER (lat IS NOT NULL) AS lon,
    arg_max(lat, id) FILTER (lon IS NOT NULL) AS lat,
    arg_max(bikes, id) AS bikes,
    arg_max(pop, id) AS pop,
    arg_max(weather, id) AS weather,
    count(*) AS copies
FROM city_facts
GROUP BY city, state_id
