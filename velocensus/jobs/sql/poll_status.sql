WITH answers AS (
    SELECT poll_id, network_id, last(valid ORDER BY fetched_at, response_id) AS valid
    FROM network_capacity
    GROUP BY poll_id, network_id
),
counts AS (
    SELECT
        poll_id,
        count(*) FILTER (country = 'US') AS home,
        count(*) FILTER (country = 'US' AND valid IS NOT TRUE) AS unanswered,
        count(*) FILTER (country IS NULL OR (country = 'US' AND city IS NULL)) AS incomplete
    FROM network_directory_scan
    LEFT JOIN answers USING (poll_id, network_id)
    GROUP BY poll_id
),
polls AS (
    SELECT DISTINCT poll_id, feed_id, fetched_at, CASE WHEN json_valid(body) THEN body END AS doc
    FROM directory_responses
)
SELECT
    poll_id,
    feed_id,
    fetched_at,
    CASE
        WHEN json_type(doc) = 'OBJECT' AND NOT json_exists(doc, '$.networks') THEN 'throttled'
        WHEN json_type(doc, '$.networks') = 'ARRAY' AND coalesce(unanswered + incomplete, 0) = 0
            THEN 'ok'
        ELSE 'error'
    END AS outcome,
    coalesce(home, 0)::INTEGER AS us_entries,
    coalesce(unanswered, 0)::INTEGER AS bad_details
FROM polls
LEFT JOIN counts USING (poll_id)
