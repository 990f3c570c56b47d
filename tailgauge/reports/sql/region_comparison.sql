-- Each region against what its requests' endpoints do in all regions.
WITH valid AS (
    SELECT * FROM requests
    WHERE isfinite(latency_ms) AND latency_ms > 0
      AND isfinite(relevance_score) AND relevance_score BETWEEN 0 AND 1
      AND status_code IS NOT NULL
),
with_peers AS (
    SELECT *,
        avg((is_success IS FALSE)::INT) OVER peers AS peer_failures,
        avg(latency_ms) OVER peers AS peer_latency
    FROM valid
    WINDOW peers AS (PARTITION BY service_name, endpoint)
)
SELECT
    region,
    count(*) AS request_count,
    count(*) FILTER (NOT is_success) AS failed_requests,
    sum(peer_failures) AS expected_failures,
    avg(latency_ms) AS mean_latency_ms,
    avg(peer_latency) AS expected_latency_ms,
    avg(latency_ms) / avg(peer_latency) AS latency_ratio
FROM with_peers
GROUP BY region
