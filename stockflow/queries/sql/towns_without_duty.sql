-- Towns and days without an office open to ordinary customers.
WITH
    served AS (
        FROM opening_hours
        WHERE worktime <> ''
            AND vip IS DISTINCT FROM 1
            AND category_serv IS DISTINCT FROM 'обслуживание юридических лиц'
    ),
    town_days AS (
        SELECT subj_rf, city, unnest((SELECT list(DISTINCT dt) FROM opening_hours)) AS dt
        FROM (SELECT DISTINCT subj_rf, city FROM opening_hours)
    )
SELECT
    *,
    (
        SELECT min(served.dt)
        FROM served
        WHERE served.subj_rf = own.subj_rf AND served.city = own.city AND served.dt > own.dt
    ) AS next_open_dt
FROM town_days AS own ANTI JOIN served USING (subj_rf, city, dt)
WHERE subj_rf IS NOT NULL AND city IS NOT NULL AND dt IS NOT NULL
