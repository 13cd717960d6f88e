-- Requests with division 0029 moved to 8647.
SELECT
    * REPLACE (regexp_replace(vsp, '^0029', '8647') AS vsp),
    (SELECT count(*) FROM stored_requests WHERE vsp LIKE '0029%') AS affected
FROM stored_requests
