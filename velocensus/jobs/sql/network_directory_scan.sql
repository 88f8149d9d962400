WITH parsed AS (
    SELECT DISTINCT *, (CASE WHEN json_valid(body) THEN body END) -> '$.networks[*]' AS listed
    FROM directory_responses
),
entries AS (
    SELECT *, unnest(listed) AS entry, generate_subscripts(listed, 1) AS place
    FROM parsed
)
SELECT
    poll_id,
    (place - 1)::INTEGER AS entry_idx,
    feed_id,
    fetched_at,
    CASE WHEN json_type(entry, '$.id') = 'VARCHAR' THEN entry ->> '$.id' END AS network_id,
    CASE WHEN json_type(entry, '$.location.city') = 'VARCHAR'
        THEN entry ->> '$.location.city' END AS city,
    CASE WHEN json_type(entry, '$.location.country') = 'VARCHAR'
        THEN entry ->> '$.location.country' END AS country,
    CASE WHEN json_type(entry, '$.location.latitude') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        THEN (entry ->> '$.location.latitude')::DOUBLE END AS lat,
    CASE WHEN json_type(entry, '$.location.longitude') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        THEN (entry ->> '$.location.longitude')::DOUBLE END AS lon
FROM entries
