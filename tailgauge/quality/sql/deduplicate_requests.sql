-- One row per request id: valid before invalid, then the latest, then the greatest.
WITH flagged AS (
    SELECT
        *,
        CASE WHEN request_id IS NULL THEN 1 ELSE count(*) OVER (PARTITION BY request_id) END
            AS copies,
        (isfinite(latency_ms) AND latency_ms > 0
            AND isfinite(relevance_score) AND relevance_score BETWEEN 0 AND 1
            AND status_code IS NOT NULL) IS TRUE AS is_valid
    FROM requests
)
SELECT * FROM flagged
QUALIFY request_id IS NULL OR 1 = row_number() OVER (
    PARTITION BY request_id
    ORDER BY is_valid DESC, timestamp DESC, service_name DESC, endpoint DESC, latency_ms DESC,
        status_code DESC, is_success DESC, relevance_score DESC, region DESC, user_id DESC
)
