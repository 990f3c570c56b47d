-- The proxy's log as request records.
SELECT
    lower(nullif(nullif(trim(request_ref, ' '), ''), '-')) AS request_id,
    CASE WHEN started_ms BETWEEN -62135596800000 AND 253402300799999
        THEN to_timestamp(floor(started_ms / 1000)) END AS timestamp,
    nullif(nullif(trim(upstream, ' '), ''), '-') AS service_name,
    nullif(nullif(trim(url_path, ' '), ''), '-') AS endpoint,
    CASE WHEN regexp_full_match(duration_us, ' *[0-9]{1,15} *')
        THEN duration_us::BIGINT / 1000 END AS latency_ms,
    CASE WHEN regexp_full_match(http_status, ' *[0-9]{1,9} *')
        THEN http_status::INT END AS status_code,
    status_code < 400 AS is_success,
    CASE WHEN regexp_full_match(score_text, ' *-?[0-9]+([.][0-9]+)? *')
        THEN score_text::DOUBLE END AS relevance_score,
    nullif(nullif(trim(site_name, ' '), ''), '-') AS region,
    nullif(nullif(trim(caller, ' '), ''), '-') AS user_id
FROM proxy_log
