-- For each id in the proxy's log, whether the request log has it with the same status.
WITH proxied AS (
    SELECT lower(trim(request_ref, ' ')) AS request_id, count(*) AS n,
        list_distinct(list(CASE WHEN regexp_full_match(http_status, ' *[0-9]{1,9} *')
            THEN http_status::INT END)) AS statuses
    FROM proxy_log
    WHERE trim(request_ref, ' ') NOT IN ('', '-')
    GROUP BY 1
),
logged AS (
    SELECT lower(trim(request_id, ' ')) AS request_id, count(*) AS n,
        list_distinct(list(status_code)) AS statuses
    FROM requests
    GROUP BY 1
)
SELECT
    request_id,
    proxied.n AS proxy_entries,
    coalesce(logged.n, 0) AS logged_rows,
    CASE
        WHEN logged.n IS NULL THEN 'missing'
        WHEN len(proxied.statuses) = 0 OR len(logged.statuses) = 0 THEN 'unknown'
        WHEN list_unique(proxied.statuses || logged.statuses) = 1 THEN 'agrees'
        ELSE 'differs'
    END AS verdict
FROM proxied LEFT JOIN logged USING (request_id)
