-- The exact numbers of distinct users that the stored sketches estimate.
SELECT
    ['service_day', 'service', 'day', 'total'][grouping(service_name, utc_day) + 1] AS grain,
    service_name,
    utc_day,
    count(*) AS request_count,
    count(DISTINCT user_id) AS distinct_users
FROM (SELECT *, timestamp::DATE AS utc_day FROM requests)
WHERE user_id IS NOT NULL AND timestamp IS NOT NULL
GROUP BY CUBE (service_name, utc_day)
HAVING count(*) > 0
