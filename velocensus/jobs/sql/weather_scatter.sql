SELECT state AS label, avg_weather AS x, avg_bikes AS y
FROM state_summary
