WITH listed AS (
    SELECT DISTINCT poll_id, network_id, fetched_at AS polled_at
    FROM network_directory_scan
    WHERE country = 'US' AND network_id IS NOT NULL
)
SELECT l.*, a.response_id, a.fetched_at AS answered_at
FROM listed l
LEFT JOIN network_capacity a
    ON a.poll_id = l.poll_id
    AND a.network_id = l.network_id
    AND a.valid
    AND a.fetched_at BETWEEN polled_at AND polled_at + INTERVAL 10 MINUTE
QUALIFY row_number() OVER (
    PARTITION BY l.poll_id, l.network_id ORDER BY a.fetched_at, a.response_id
) = 1
