-- Every request, with misspelt services and regions put right.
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
)
SELECT requests.* REPLACE (
    coalesce(services.listed_name, service_name) AS service_name,
    coalesce(regions.listed_name, region) AS region
)
FROM requests
LEFT JOIN unlisted services
    ON services.column_name = 'service_name' AND services.logged_name = service_name
LEFT JOIN unlisted regions ON regions.column_name = 'region' AND regions.logged_name = region
