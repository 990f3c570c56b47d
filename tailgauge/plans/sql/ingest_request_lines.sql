-- Each raw line with its outcome and what can be read of its request.
WITH objects AS (
    SELECT *, CASE WHEN json_type(try_cast(payload AS JSON)) = 'OBJECT' THEN payload END AS body
    FROM request_lines
),
parsed AS (
    SELECT
        line_id,
        body,
        body ->> 'request_id' AS request_id,
        CASE WHEN regexp_full_match(body ->> 'timestamp', '[\d-]{10}T[\d:.]+(Z|[+-][\d:]+)')
            THEN try_cast(body ->> 'timestamp' AS TIMESTAMPTZ) END AS timestamp,
        body ->> 'service_name' AS service_name,
        body ->> 'endpoint' AS endpoint,
        CASE WHEN isfinite(try_cast(body ->> 'latency_ms' AS DOUBLE))
            THEN (body ->> 'latency_ms')::DOUBLE END AS latency_ms,
        CASE WHEN try_cast(body ->> 'status_code' AS DOUBLE) % 1 = 0
            THEN try_cast(body ->> 'status_code' AS INT) END AS status_code,
        status_code < 400 AS is_success,
        CASE WHEN isfinite(try_cast(body ->> 'relevance_score' AS DOUBLE))
            THEN (body ->> 'relevance_score')::DOUBLE END AS relevance_score,
        body ->> 'region' AS region,
        body ->> 'user_id' AS user_id
    FROM objects
)
SELECT
    line_id,
    CASE
        WHEN body IS NULL THEN 'malformed'
        WHEN latency_ms > 0 AND relevance_score BETWEEN 0 AND 1 AND status_code IS NOT NULL
            THEN 'loaded'
        ELSE 'invalid'
    END AS outcome,
    * EXCLUDE (line_id, body)
FROM parsed
