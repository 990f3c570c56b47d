-- Each service's busiest quarter hour against the peaks of all its regions but one,
-- after misspelt names have been put right.
WITH names AS (
    SELECT 'service_name' AS column_name, service_name AS name, false AS is_listed FROM requests
    UNION ALL SELECT 'region', region, false FROM requests
    UNION ALL SELECT 'service_name', service_name, true FROM service_profiles
    UNION ALL SELECT 'region', region, true FROM deploy_regions
),
spellings AS (
    SELECT column_name, name, bool_or(is_listed) AS is_listed, count(*) AS row_count,
        regexp_replace(
            translate(
                trim(name, e' \t\r\n' || chr(160)),
                'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                'abcdefghijklmnopqrstuvwxyz'
            ),
            '\p{Pd}', '-', 'g'
        ) AS spelling
    FROM names
    WHERE name IS NOT NULL
    GROUP BY 1, 2
),
unlisted AS (
    SELECT column_name, name AS logged_name,
        CASE WHEN count(*) FILTER (is_listed) OVER alike = 1
            THEN max(name) FILTER (is_listed) OVER alike END AS listed_name,
        row_count
    FROM spellings
    WINDOW alike AS (PARTITION BY column_name, spelling)
    QUALIFY NOT is_listed
),
repaired AS (
    SELECT requests.* REPLACE (
        coalesce(services.listed_name, service_name) AS service_name,
        coalesce(regions.listed_name, region) AS region
    )
    FROM requests
    LEFT JOIN unlisted services
        ON services.column_name = 'service_name' AND services.logged_name = service_name
    LEFT JOIN unlisted regions ON regions.column_name = 'region' AND regions.logged_name = region
),
loads AS (
    SELECT service_name, region, time_bucket(INTERVAL 15 MINUTE, timestamp) AS slot, count(*) AS n
    FROM repaired
    WHERE trim(service_name, ' ') <> '' AND trim(region, ' ') <> '' AND timestamp IS NOT NULL
    GROUP BY ALL
),
regions AS (SELECT service_name, region, max(n) AS region_peak FROM loads GROUP BY ALL),
services AS (
    SELECT service_name, max(n)::BIGINT AS service_peak
    FROM (SELECT service_name, slot, sum(n) AS n FROM loads GROUP BY ALL)
    GROUP BY ALL
)
SELECT
    service_name,
    lost.region AS lost_region,
    region_peak,
    service_peak,
    (
        SELECT coalesce(sum(other.region_peak), 0)::BIGINT
        FROM regions other
        WHERE other.service_name = lost.service_name AND other.region <> lost.region
    ) AS surviving_peak,
    service_peak / nullif(sum(region_peak) OVER (PARTITION BY service_name) - region_peak, 0)
        AS overload_factor
FROM regions lost JOIN services USING (service_name)
