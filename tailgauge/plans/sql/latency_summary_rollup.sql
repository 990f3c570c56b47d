-- The exact latency percentiles that the stored histograms estimate.
WITH valid AS (
    SELECT * FROM requests
    WHERE isfinite(latency_ms) AND latency_ms > 0
      AND isfinite(relevance_score) AND relevance_score BETWEEN 0 AND 1
      AND status_code IS NOT NULL
      AND timestamp IS NOT NULL
)
SELECT
    CASE grouping(service_name, utc_day) WHEN 0 THEN 'service_day' WHEN 1 THEN 'service'
        ELSE 'total' END AS grain,
    service_name,
    utc_day,
    count(*) AS record_count,
    quantile_disc(latency_ms, 0.5) AS p50_latency_ms,
    quantile_disc(latency_ms, 0.95) AS p95_latency_ms,
    quantile_disc(latency_ms, 0.99) AS p99_latency_ms
FROM (SELECT *, timestamp::DATE AS utc_day FROM valid)
GROUP BY ROLLUP (service_name, utc_day)
HAVING count(*) > 0
