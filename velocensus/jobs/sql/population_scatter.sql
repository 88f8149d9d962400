SELECT state AS label, total_pop AS x, avg_bikes AS y
FROM state_summary
