-- Load, failures and latency per region and hour of its local day.
WITH valid AS (
    SELECT * FROM requests
    WHERE isfinite(latency_ms) AND latency_ms > 0
      AND isfinite(relevance_score) AND relevance_score BETWEEN 0 AND 1
      AND status_code IS NOT NULL
      AND timestamp IS NOT NULL
)
SELECT
    region,
    hour(timestamp + to_minutes(coalesce(utc_offset_minutes, 0)))::INT AS local_hour,
    utc_offset_minutes IS NOT NULL AS offset_known,
    count(*) AS request_count,
    count(*) FILTER (NOT is_success) AS failed_requests,
    avg(latency_ms) AS mean_latency_ms,
    count(*) / sum(count(*)) OVER (PARTITION BY region) AS traffic_share
FROM valid LEFT JOIN deploy_regions USING (region)
GROUP BY 1, 2, 3
