-- The one-sided Kolmogorov-Smirnov distances between latencies before and after a moment.
WITH valid AS (
    SELECT * FROM requests
    WHERE isfinite(latency_ms) AND latency_ms > 0
      AND isfinite(relevance_score) AND relevance_score BETWEEN 0 AND 1
      AND status_code IS NOT NULL
      AND service_name IS NOT NULL AND timestamp IS NOT NULL
),
counts AS (
    SELECT service_name,
        count(*) FILTER (is_before) OVER service AS requests_before,
        count(*) FILTER (NOT is_before) OVER service AS requests_after,
        count(*) FILTER (is_before) OVER at_most / requests_before AS b,
        count(*) FILTER (NOT is_before) OVER at_most / requests_after AS a
    FROM (SELECT *, timestamp < TIMESTAMPTZ '2025-02-07 00:00:00Z' AS is_before FROM valid)
    WINDOW service AS (PARTITION BY service_name),
        at_most AS (PARTITION BY service_name ORDER BY latency_ms)
)
SELECT service_name, requests_before, requests_after,
    max(b - a) AS slower_gap, max(a - b) AS faster_gap
FROM counts
WHERE requests_before > 0 AND requests_after > 0
GROUP BY 1, 2, 3
