-- Heavily failing cells, grouped by the transitive closure of their links.
WITH RECURSIVE valid AS (
    SELECT * FROM requests
    WHERE isfinite(latency_ms) AND latency_ms > 0
      AND isfinite(relevance_score) AND relevance_score BETWEEN 0 AND 1
      AND status_code IS NOT NULL
      AND service_name IS NOT NULL AND region IS NOT NULL AND timestamp IS NOT NULL
),
cells AS (
    SELECT service_name, region, time_bucket(INTERVAL 15 MINUTE, timestamp) AS slot_start,
        count(*) AS request_count, count(*) FILTER (NOT is_success) AS failed_requests,
        row_number() OVER (ORDER BY slot_start, service_name, region) AS cell
    FROM valid
    GROUP BY 1, 2, 3
    HAVING failed_requests >= 3 AND 4 * failed_requests >= request_count
),
links AS MATERIALIZED (
    SELECT a.cell, b.cell AS neighbour
    FROM cells AS a
    JOIN cells AS b ON (a.service_name = b.service_name OR a.region = b.region)
        AND abs(epoch(a.slot_start) - epoch(b.slot_start)) <= 900
),
reached (cell, origin) AS (
    SELECT cell, cell FROM cells
    UNION
    SELECT neighbour, origin FROM reached JOIN links USING (cell) WHERE origin < neighbour
)
SELECT
    cells.* EXCLUDE (cell),
    dense_rank() OVER (ORDER BY first_cell) AS incident_no,
    count(*) OVER (PARTITION BY first_cell) AS incident_cells
FROM cells JOIN (SELECT cell, min(origin) AS first_cell FROM reached GROUP BY cell) USING (cell)
