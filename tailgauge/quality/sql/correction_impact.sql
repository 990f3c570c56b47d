-- Each service's days in the log as recorded and as corrected, where changes touch them.
WITH newest AS (
    SELECT DISTINCT ON (request_id) * FROM request_changes
    WHERE request_id IS NOT NULL
    ORDER BY change_id DESC
),
fates AS (
    SELECT 'kept' AS fate, * FROM requests ANTI JOIN newest USING (request_id)
    UNION ALL BY NAME
    SELECT 'removed' AS fate, * FROM requests SEMI JOIN newest USING (request_id)
    UNION ALL BY NAME
    SELECT 'added' AS fate, * FROM newest WHERE NOT is_deleted
),
valid AS (
    SELECT *, 100 * (is_success IS false)::INT AS failure FROM fates
    WHERE isfinite(latency_ms) AND latency_ms > 0
      AND isfinite(relevance_score) AND relevance_score BETWEEN 0 AND 1
      AND status_code IS NOT NULL
)
SELECT
    service_name,
    timestamp::DATE AS utc_day,
    count(*) FILTER (fate = 'removed') AS removed_rows,
    count(*) FILTER (fate = 'added') AS added_rows,
    count(*) FILTER (fate <> 'added') AS requests_before,
    avg(failure) FILTER (fate <> 'added') AS failure_pct_before,
    avg(latency_ms) FILTER (fate <> 'added') AS mean_latency_ms_before,
    count(*) FILTER (fate <> 'removed') AS requests_after,
    avg(failure) FILTER (fate <> 'removed') AS failure_pct_after,
    avg(latency_ms) FILTER (fate <> 'removed') AS mean_latency_ms_after
FROM valid
GROUP BY 1, 2
HAVING removed_rows + added_rows > 0
