-- Rows that each service loses to validation, and its failure rate before and after.
WITH judged AS (
    SELECT
        service_name,
        is_success IS FALSE AS failed,
        (isfinite(latency_ms) AND latency_ms > 0) IS TRUE AS good_latency,
        (isfinite(relevance_score) AND relevance_score BETWEEN 0 AND 1) IS TRUE AS good_relevance,
        status_code IS NOT NULL AS has_status,
        good_latency AND good_relevance AND has_status AS is_valid
    FROM requests
)
SELECT
    service_name,
    count(*) AS raw_rows,
    count(*) FILTER (is_valid) AS valid_rows,
    count(*) FILTER (NOT good_latency) AS bad_latency,
    count(*) FILTER (NOT good_relevance) AS bad_relevance,
    count(*) FILTER (NOT has_status) AS missing_status,
    100 * avg(failed::INT) AS raw_failure_pct,
    100 * avg(failed::INT) FILTER (is_valid) AS valid_failure_pct
FROM judged
GROUP BY service_name
