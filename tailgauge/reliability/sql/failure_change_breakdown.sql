-- The change in the failure fraction, split by service, region and kind of effect.
WITH valid AS (
    SELECT * FROM requests
    WHERE isfinite(latency_ms) AND latency_ms > 0
      AND isfinite(relevance_score) AND relevance_score BETWEEN 0 AND 1
      AND status_code IS NOT NULL
      AND timestamp IS NOT NULL
),
groups AS (
    SELECT service_name, region,
        count(*) FILTER (is_before) AS requests_before,
        count(*) FILTER (NOT is_before) AS requests_after,
        avg((is_success IS FALSE)::INT) FILTER (is_before) AS r0,
        avg((is_success IS FALSE)::INT) FILTER (NOT is_before) AS r1
    FROM (SELECT *, timestamp < TIMESTAMPTZ '2025-02-07 00:00:00Z' AS is_before FROM valid)
    GROUP BY 1, 2
),
weighted AS (
    SELECT * REPLACE (coalesce(r0, r1) AS r0, coalesce(r1, r0) AS r1),
        requests_before / nullif(sum(requests_before) OVER (), 0) AS w0,
        requests_after / nullif(sum(requests_after) OVER (), 0) AS w1
    FROM groups
)
SELECT service_name, region, requests_before, requests_after,
    (w1 - w0) * (r0 + r1) / 2 AS mix_effect,
    (r1 - r0) * (w0 + w1) / 2 AS rate_effect
FROM weighted
WHERE w0 IS NOT NULL AND w1 IS NOT NULL
