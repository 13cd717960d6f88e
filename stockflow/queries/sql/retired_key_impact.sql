-- All stock and flags before and after requests and deliveries move from division 0029 to 8647.
WITH
    moved_requests AS MATERIALIZED (
        SELECT * REPLACE (regexp_replace(vsp, '^0029', '8647') AS vsp) FROM stored_requests
    ),
    moved_deliveries AS MATERIALIZED (
        SELECT * REPLACE (regexp_replace(vsp, '^0029', '8647') AS vsp) FROM stored_deliveries
    ),
    given AS (FROM @stock_and_flags),
    moved AS (
        WITH stored_requests AS (FROM moved_requests), stored_deliveries AS (FROM moved_deliveries)
        FROM @stock_and_flags
    )
SELECT
    kind, item,
    given.vsp AS old_vsp, moved.vsp AS new_vsp,
    given.stock AS old_stock, moved.stock AS new_stock,
    given.flags AS old_flags, moved.flags AS new_flags
FROM given FULL JOIN moved USING (kind, item)
WHERE old_vsp IS DISTINCT FROM new_vsp
    OR old_stock IS DISTINCT FROM new_stock
    OR old_flags IS DISTINCT FROM new_flags
