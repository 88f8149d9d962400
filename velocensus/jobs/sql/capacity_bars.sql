SELECT
    state AS label,
    (row_number() OVER (ORDER BY state))::INTEGER AS bar_no,
    avg_bikes,
    coalesce(avg_bikes, 0) AS value
FROM state_summary
