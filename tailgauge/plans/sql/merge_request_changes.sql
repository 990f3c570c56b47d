-- The log after each request's newest change.
WITH newest AS (
    SELECT DISTINCT * FROM request_changes
    WHERE request_id IS NOT NULL
    QUALIFY change_id = max(change_id) OVER (PARTITION BY request_id)
),
corrected AS (
    SELECT * FROM requests ANTI JOIN newest USING (request_id)
    UNION ALL
    SELECT * EXCLUDE (change_id, changed_at, is_deleted) FROM newest WHERE NOT is_deleted
)
SELECT * FROM corrected
