-- Branch days whose total differs after a reload.
-- uses: refresh_sales
WITH
    earlier AS (SELECT vsp, dt, coalesce(sum(expense_cnt), 0) AS n FROM stored_sales GROUP BY ALL),
    later AS (SELECT vsp, dt, coalesce(sum(expense_cnt), 0) AS n FROM refresh_sales GROUP BY ALL)
SELECT
    coalesce(earlier.vsp, later.vsp) AS vsp,
    coalesce(earlier.dt, later.dt) AS dt,
    earlier.n::BIGINT AS old_units,
    later.n::BIGINT AS new_units,
    CASE
        WHEN earlier.n IS NULL THEN 'added'
        WHEN later.n IS NULL THEN 'removed'
        ELSE 'corrected'
    END AS change_kind
FROM earlier
FULL JOIN later ON earlier.vsp IS NOT DISTINCT FROM later.vsp AND earlier.dt = later.dt
WHERE earlier.n IS DISTINCT FROM later.n AND coalesce(earlier.dt, later.dt) IS NOT NULL
