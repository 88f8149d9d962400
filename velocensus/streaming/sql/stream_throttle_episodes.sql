WITH refused (service, id, fetched_at) AS (
    SELECT 'directory', poll_id, fetched_at FROM directory_responses WHERE status = 429
    UNION SELECT 'detail', response_id, fetched_at FROM detail_responses WHERE status = 429
    UNION SELECT 'weather', response_id, fetched_at FROM weather_responses WHERE status = 429
),
marked AS (
    SELECT *, (fetched_at < lag(fetched_at) OVER in_order + INTERVAL 10 MINUTE) IS NOT TRUE AS opens
    FROM refused
    WINDOW in_order AS (PARTITION BY service ORDER BY fetched_at)
),
numbered AS (
    SELECT *, sum(opens::INTEGER) OVER (PARTITION BY service ORDER BY fetched_at) AS episode
    FROM marked
)
SELECT service, min(fetched_at) AS first_at, max(fetched_at) AS last_at, count(*) AS refusals
FROM numbered
GROUP BY service, episode
