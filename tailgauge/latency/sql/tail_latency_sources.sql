-- The endpoints and regions of the requests above their service's P99.
WITH valid AS (
    SELECT * FROM requests
    WHERE isfinite(latency_ms) AND latency_ms > 0
      AND isfinite(relevance_score) AND relevance_score BETWEEN 0 AND 1
      AND status_code IS NOT NULL
),
marked AS (
    SELECT *, quantile_disc(latency_ms, 0.99) OVER (PARTITION BY service_name) AS p99_latency_ms
    FROM valid
),
sources AS (
    SELECT service_name, endpoint, region, p99_latency_ms, count(*) AS request_count,
        count(*) FILTER (latency_ms > p99_latency_ms) AS tail_requests
    FROM marked
    GROUP BY 1, 2, 3, 4
)
SELECT *,
    tail_requests / sum(tail_requests) OVER service AS tail_share,
    tail_share / (request_count / sum(request_count) OVER service) AS lift
FROM sources
WINDOW service AS (PARTITION BY service_name)
QUALIFY tail_requests > 0
