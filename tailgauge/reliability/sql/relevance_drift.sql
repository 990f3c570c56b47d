-- Population stability index of each day's relevance against a baseline period.
WITH valid AS (
    SELECT * FROM requests
    WHERE isfinite(latency_ms) AND latency_ms > 0
      AND isfinite(relevance_score) AND relevance_score BETWEEN 0 AND 1
      AND status_code IS NOT NULL
      AND service_name IS NOT NULL AND timestamp IS NOT NULL
),
binned AS (
    SELECT *, len([e FOR e IN range(1, 10) IF relevance_score >= e / 10]) AS bin FROM valid
),
baselines AS (
    SELECT service_name, count(*) AS baseline_count, avg(relevance_score) AS baseline_mean,
        histogram(bin) AS baseline_bins
    FROM binned WHERE timestamp < TIMESTAMPTZ '2025-02-05 00:00:00Z'
    GROUP BY 1
),
days AS (
    SELECT service_name, timestamp::DATE AS utc_day, count(*) AS request_count,
        avg(relevance_score) AS mean_relevance, histogram(bin) AS day_bins
    FROM binned WHERE timestamp >= TIMESTAMPTZ '2025-02-05 00:00:00Z'
    GROUP BY 1, 2
),
shares AS (
    SELECT *,
        (coalesce(day_bins[bin], 0) + 1) / (request_count + 10) AS d,
        (coalesce(baseline_bins[bin], 0) + 1) / (baseline_count + 10) AS b
    FROM (SELECT *, unnest(range(10)) AS bin FROM days JOIN baselines USING (service_name))
)
SELECT service_name, utc_day, request_count, baseline_count, mean_relevance, baseline_mean,
    sum((d - b) * ln(d / b)) AS drift_index
FROM shares
GROUP BY ALL
