-- The requests that are fit for reporting.
SELECT * FROM requests
WHERE isfinite(latency_ms) AND latency_ms > 0
  AND isfinite(relevance_score) AND relevance_score BETWEEN 0 AND 1
  AND status_code IS NOT NULL
