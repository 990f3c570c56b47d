-- Every request, with the success flag that its status implies.
SELECT * REPLACE (status_code < 400 AS is_success) FROM requests
