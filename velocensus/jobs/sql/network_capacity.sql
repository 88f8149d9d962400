WITH parsed AS (
    SELECT DISTINCT *, (CASE WHEN json_valid(body) THEN body END) -> '$.network.stations' AS listed
    FROM detail_responses
),
checked AS (
    SELECT *, coalesce(
        json_type(listed) = 'ARRAY'
        AND list_has_all(['OBJECT'], json_type(listed, '$[*]'))
        AND list_has_all(
            ['BIGINT', 'UBIGINT', 'NULL'],
            json_type(listed, '$[*].free_bikes') || json_type(listed, '$[*].empty_slots')
        ),
        false
    ) AS valid
    FROM parsed
)
SELECT
    response_id,
    poll_id,
    network_id,
    fetched_at,
    valid,
    CASE WHEN valid THEN json_array_length(listed)::INTEGER END AS stations,
    CASE WHEN valid THEN coalesce(
        list_sum(((listed ->> '$[*].free_bikes') || (listed ->> '$[*].empty_slots'))::BIGINT[]), 0
    )::BIGINT END AS capacity
FROM checked
