-- Traffic per route, beside the routes that are declared.
WITH valid AS (
    SELECT * FROM requests
    WHERE isfinite(latency_ms) AND latency_ms > 0
      AND isfinite(relevance_score) AND relevance_score BETWEEN 0 AND 1
      AND status_code IS NOT NULL
      AND service_name IS NOT NULL AND endpoint IS NOT NULL
),
paths AS (
    SELECT service_name, endpoint, false AS declared, is_success, latency_ms FROM valid
    UNION ALL
    SELECT service_name, endpoint, true, NULL, NULL FROM service_endpoints
),
segmented AS (
    SELECT *, string_split(translate(regexp_extract(endpoint, '^[^?#]*'),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '/') AS segments
    FROM paths
)
SELECT
    service_name,
    concat('/', array_to_string([
        CASE WHEN regexp_full_match(s, '[0-9]+|[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}')
            THEN '{id}' ELSE s END
        FOR s IN segments IF s <> ''], '/')) AS route,
    bool_or(declared) AS is_declared,
    count(latency_ms) AS request_count,
    count(*) FILTER (NOT is_success) AS failed_requests,
    avg(latency_ms) AS mean_latency_ms
FROM segmented
GROUP BY 1, 2
