-- Centre, spread and range of relevance per service.
WITH valid AS (
    SELECT * FROM requests
    WHERE isfinite(latency_ms) AND latency_ms > 0
      AND isfinite(relevance_score) AND relevance_score BETWEEN 0 AND 1
      AND status_code IS NOT NULL
)
SELECT
    service_name,
    round(avg(relevance_score)::DECIMAL(38, 11), 4)::DOUBLE AS mean_relevance,
    round(quantile_disc(relevance_score, 0.5)::DECIMAL(38, 11), 4)::DOUBLE AS median_relevance,
    round(stddev_samp(relevance_score)::DECIMAL(38, 11), 4)::DOUBLE AS stddev_relevance,
    round(min(relevance_score)::DECIMAL(38, 11), 4)::DOUBLE AS min_relevance,
    round(max(relevance_score)::DECIMAL(38, 11), 4)::DOUBLE AS max_relevance
FROM valid
GROUP BY service_name
ORDER BY service_name NULLS FIRST
