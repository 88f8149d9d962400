SELECT
    state AS label,
    (row_number() OVER (ORDER BY state))::INTEGER AS bar_no,
    sum(pop)::BIGINT AS value
FROM city_facts f
JOIN state_dim s ON s.id = f.state_id
WHERE bikes IS NOT NULL
GROUP BY state
