-- Each service's share of traffic and log-normal latency profile.
WITH valid AS (
    SELECT * FROM requests
    WHERE isfinite(latency_ms) AND latency_ms > 0
      AND isfinite(relevance_score) AND relevance_score BETWEEN 0 AND 1
      AND status_code IS NOT NULL
      AND service_name IS NOT NULL
)
SELECT
    service_name,
    count(*) AS record_count,
    count(*) / sum(count(*)) OVER () AS traffic_weight,
    avg(ln(latency_ms)) AS latency_mu,
    stddev_pop(ln(latency_ms)) AS latency_sigma
FROM valid
GROUP BY service_name
