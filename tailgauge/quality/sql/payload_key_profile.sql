-- The top-level keys of the well-formed payloads.
WITH objects AS (
    SELECT * FROM request_lines WHERE json_type(try_cast(payload AS JSON)) = 'OBJECT'
),
entries AS (
    SELECT received_at, payload_key, payload ->> payload_key AS text,
        try_cast(text AS DOUBLE) AS number
    FROM (SELECT *, unnest(list_distinct(json_keys(payload))) AS payload_key FROM objects)
),
judged AS (
    SELECT *, CASE
        WHEN payload_key IN ('request_id', 'service_name', 'endpoint', 'region', 'user_id')
            THEN text IS NULL
        WHEN payload_key IN ('latency_ms', 'relevance_score') THEN isfinite(number) IS NOT true
        WHEN payload_key = 'status_code'
            THEN try_cast(text AS INT) IS NULL OR number % 1 <> 0
        WHEN payload_key = 'timestamp'
            THEN try_cast(text AS TIMESTAMPTZ) IS NULL
                OR NOT regexp_full_match(text, '[\d-]{10}T[\d:.]+(Z|[+-][\d:]+)')
    END AS is_unusable
    FROM entries
)
SELECT
    payload_key,
    count(is_unusable) > 0 AS is_read,
    count(*) AS line_count,
    count(*) FILTER (is_unusable) AS unusable_lines,
    min(received_at) AS first_received_at,
    max(received_at) AS last_received_at
FROM judged
GROUP BY 1
