SELECT
    grouping(state) = 1 AS is_total,
    coalesce(state, 'ALL') AS state,
    count(*) AS cities,
    count(bikes) AS served_cities,
    count(weather) AS measured_cities,
    sum(pop)::BIGINT AS total_pop,
    (sum(pop) FILTER (bikes IS NOT NULL))::BIGINT AS served_pop,
    sum(bikes)::BIGINT AS total_bikes,
    CASE WHEN sum(pop) > 0 THEN 100000 * sum(bikes) / sum(pop) END AS bikes_per_100k,
    sum(weather * pop) FILTER (pop > 0)
        / sum(pop) FILTER (pop > 0 AND weather IS NOT NULL) AS weighted_weather
FROM city_facts f
JOIN state_dim s ON s.id = f.state_id
GROUP BY ROLLUP (s.state)
