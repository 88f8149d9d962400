WITH parsed AS (
    SELECT DISTINCT *, CASE WHEN json_valid(body) THEN body END AS document
    FROM weather_responses
)
SELECT
    response_id,
    lat,
    lon,
    fetched_at,
    CASE WHEN json_type(document, '$.main.temp') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        THEN (document ->> '$.main.temp')::DOUBLE END AS temperature,
    CASE WHEN body IS NULL THEN 'no_body'
        WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
        WHEN temperature IS NULL THEN 'no_temperature' END AS problem
FROM parsed
