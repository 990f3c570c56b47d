-- Requests per service, hour and doubling bucket, which is the bit length of the whole
-- milliseconds.
WITH valid AS (
    SELECT * FROM requests
    WHERE isfinite(latency_ms) AND latency_ms > 0
      AND isfinite(relevance_score) AND relevance_score BETWEEN 0 AND 1
      AND status_code IS NOT NULL
      AND timestamp IS NOT NULL
),
cells AS (
    SELECT
        service_name,
        date_trunc('hour', timestamp) AS hour,
        length(ltrim(bin(floor(latency_ms)::HUGEINT), '0'))::INT AS bucket,
        count(*) AS request_count
    FROM valid
    GROUP BY 1, 2, 3
)
SELECT *,
    sum(request_count) OVER (PARTITION BY service_name, hour ORDER BY bucket)
        / sum(request_count) OVER (PARTITION BY service_name, hour) AS cumulative_share
FROM cells
