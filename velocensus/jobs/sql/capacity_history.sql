WITH kept AS (
    SELECT network_id, fetched_at, arg_max(capacity, response_id) AS capacity
    FROM network_capacity
    WHERE valid
    GROUP BY network_id, fetched_at
),
placed AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY network_id ORDER BY fetched_at)
            - row_number() OVER (PARTITION BY network_id, capacity ORDER BY fetched_at) AS run
    FROM kept
)
SELECT
    network_id,
    min(fetched_at) AS valid_from,
    lead(min(fetched_at)) OVER (PARTITION BY network_id ORDER BY min(fetched_at)) AS valid_to,
    capacity,
    count(*) AS responses
FROM placed
GROUP BY network_id, capacity, run
