WITH checked AS (
    SELECT *, [
        CASE WHEN state_id NOT IN (SELECT id FROM state_dim) THEN 'unknown_state' END,
        CASE WHEN id > min(id) OVER (PARTITION BY city, state_id) THEN 'repeated_city' END,
        CASE WHEN (abs(lat) <= 90 AND abs(lon) <= 180) IS NOT TRUE THEN 'bad_point' END,
        CASE WHEN coalesce(pop, 0) <= 0 THEN 'bad_pop' END,
        CASE WHEN bikes < 0 THEN 'negative_bikes' END
    ] AS broken
    FROM city_facts
)
SELECT id, unnest(list_distinct(broken)) AS violation, city, state_id
FROM checked
