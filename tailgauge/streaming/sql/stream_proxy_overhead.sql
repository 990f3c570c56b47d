-- Each proxy entry with the requests of its id that began within 60 seconds of it.
WITH entries AS (
    SELECT entry_id, started_ms, lower(trim(request_ref, ' ')) AS request_id,
        try_cast(duration_us AS BIGINT) / 1000 AS duration_ms
    FROM proxy_log
    WHERE regexp_full_match(duration_us, ' *[0-9]{1,15} *')
      AND trim(request_ref, ' ') NOT IN ('', '-')
)
SELECT entry_id, request_id, service_name, latency_ms, duration_ms - latency_ms AS overhead_ms
FROM entries JOIN requests USING (request_id)
WHERE isfinite(latency_ms) AND latency_ms > 0
  AND abs(1000 * started_ms::HUGEINT - epoch_us(timestamp)) <= 60000000
