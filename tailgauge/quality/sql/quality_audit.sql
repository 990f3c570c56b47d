-- Number of raw rows that break each rule.
UNPIVOT (
    SELECT
        count(*) FILTER (service_name IS NULL) AS null_service_name,
        count(*) FILTER (endpoint IS NULL) AS null_endpoint,
        count(*) FILTER (latency_ms IS NULL) AS null_latency_ms,
        count(*) FILTER (status_code IS NULL) AS null_status_code,
        count(*) FILTER (is_success IS NULL) AS null_is_success,
        count(*) FILTER (latency_ms <= 0) AS latency_not_positive,
        count(*) FILTER (NOT isfinite(latency_ms)) AS latency_not_finite,
        count(*) FILTER (relevance_score < 0 OR relevance_score > 1 OR isnan(relevance_score))
            AS relevance_out_of_range,
        count(*) FILTER (status_code NOT IN (200, 201, 400, 404, 500, 502, 503)) AS unknown_status,
        count(*) FILTER (is_success <> (status_code < 400)) AS flag_contradicts_status
    FROM requests
) ON COLUMNS(*) INTO NAME rule VALUE violations
