-- Each service's observed time, and its runs of heavily failing or improbably silent quarter hours.
WITH valid AS (
    SELECT * FROM requests
    WHERE isfinite(latency_ms) AND latency_ms > 0
      AND isfinite(relevance_score) AND relevance_score BETWEEN 0 AND 1
      AND status_code IS NOT NULL
      AND service_name IS NOT NULL AND timestamp IS NOT NULL
),
slots AS (
    SELECT service_name, floor(epoch(timestamp) / 900)::BIGINT AS slot, count(*) AS n,
        count(*) FILTER (NOT is_success) >= greatest(3, count(*) / 4) AS is_down
    FROM valid
    GROUP BY 1, 2
),
recorded AS (
    SELECT slot FROM slots GROUP BY slot QUALIFY sum(n) >= 0.1e0 * avg(sum(n)) OVER ()
),
calendar AS (
    SELECT slot, min(last_slot) OVER (ORDER BY slot DESC) + 1 AS recorded_until
    FROM (
        SELECT slot,
            CASE WHEN lead(slot) OVER (ORDER BY slot) <= slot + 96 THEN NULL ELSE slot END AS last_slot
        FROM recorded
    )
),
silences AS (
    SELECT s.*, recorded_until,
        CASE WHEN s.slot < recorded_until
            THEN least(lead(s.slot) OVER timeline, recorded_until) - s.slot - 1 ELSE 0 END AS silence
    FROM slots s ASOF LEFT JOIN calendar c ON s.slot >= c.slot
    WINDOW timeline AS (PARTITION BY service_name ORDER BY s.slot)
),
judged AS (
    SELECT *, silence * sum(n) OVER recording >= 50 * sum(silence + 1) OVER recording AS is_missed
    FROM silences
    WINDOW recording AS (PARTITION BY service_name, recorded_until)
),
timeline AS (
    SELECT service_name, slot, is_down FROM judged
    UNION ALL
    SELECT service_name, unnest(range(slot + 1, slot + 1 + silence)), is_missed FROM judged
),
down AS (
    SELECT service_name, slot - row_number() OVER (PARTITION BY service_name ORDER BY slot) AS outage
    FROM timeline
    WHERE is_down
),
outages AS (
    SELECT service_name, 15e0 * count(*) AS minutes FROM down GROUP BY service_name, outage
),
observed AS (
    SELECT service_name, 15e0 * count(*) AS observed_minutes,
        15e0 * count(*) FILTER (NOT is_down) AS up_minutes
    FROM timeline
    GROUP BY 1
)
SELECT
    service_name,
    observed_minutes,
    100 * up_minutes / observed_minutes AS availability_pct,
    count(minutes) AS outages,
    max(minutes) AS longest_outage_minutes,
    avg(minutes) AS mean_minutes_to_recover,
    up_minutes / nullif(count(minutes), 0) AS mean_minutes_between_outages
FROM observed LEFT JOIN outages USING (service_name)
GROUP BY service_name, observed_minutes, up_minutes
