WITH cities AS (
    SELECT state, f.*, if(bikes IS NULL, 'largest_unserved', 'most_bikes') AS ranking
    FROM city_facts f
    JOIN state_dim s ON s.id = f.state_id
    QUALIFY f.id = max(f.id) OVER (PARTITION BY city, state_id)
)
SELECT state, ranking, (row_number() OVER by_score)::INTEGER AS place, id, city, pop, bikes
FROM cities
WHERE bikes IS NOT NULL OR pop IS NOT NULL
WINDOW by_score AS (PARTITION BY state, ranking ORDER BY coalesce(bikes, pop) DESC, id)
QUALIFY place <= 10
