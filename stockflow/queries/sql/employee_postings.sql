-- Runs of days on which an employee sold most at the same branch.
WITH
    shifts AS (
        SELECT tab_num, dt, vsp, coalesce(sum(expense_cnt), 0) AS units
        FROM stored_sales
        WHERE tab_num IS NOT NULL AND dt IS NOT NULL AND vsp IS NOT NULL
        GROUP BY ALL
    ),
    main AS (SELECT DISTINCT ON (tab_num, dt) * FROM shifts ORDER BY units DESC, vsp),
    runs AS (
        SELECT
            *,
            row_number() OVER (PARTITION BY tab_num ORDER BY dt)
                - row_number() OVER (PARTITION BY tab_num, vsp ORDER BY dt) AS run
        FROM main
    )
SELECT
    tab_num,
    row_number() OVER (PARTITION BY tab_num ORDER BY min(dt)) AS posting_no,
    vsp,
    min(dt) AS first_dt,
    max(dt) AS last_dt,
    count(*) AS work_days,
    sum(units)::BIGINT AS units
FROM runs
GROUP BY tab_num, vsp, run
