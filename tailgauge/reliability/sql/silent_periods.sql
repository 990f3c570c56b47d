-- The gaps of over 30 minutes between a catalogued service's requests.
WITH instants AS (
    SELECT service_name, timestamp FROM requests SEMI JOIN service_profiles USING (service_name)
    WHERE timestamp BETWEEN '2025-02-03 00:00:00Z' AND '2025-02-10 00:00:00Z'
    UNION
    SELECT service_name, TIMESTAMPTZ '2025-02-03 00:00:00Z' FROM service_profiles
    UNION
    SELECT service_name, TIMESTAMPTZ '2025-02-10 00:00:00Z' FROM service_profiles
)
SELECT
    service_name,
    lag(timestamp) OVER (PARTITION BY service_name ORDER BY timestamp) AS silent_from,
    timestamp AS silent_until,
    (epoch_us(silent_until) - epoch_us(silent_from)) // 1000000 AS silent_seconds
FROM instants
QUALIFY silent_until > silent_from + INTERVAL 30 MINUTE
