-- A full load of sales against the table that four month-end refreshes leave, per branch and month.
-- uses: warehouse_sales
WITH
    booked AS (FROM branch_operations),
    march AS (
        WITH branch_operations AS (FROM booked WHERE date_month <= '2020-03-31'),
            stored_sales AS (FROM warehouse_sales LIMIT 0)
        FROM @refresh_sales
    ),
    april AS (
        WITH branch_operations AS (FROM booked WHERE date_month <= '2020-04-30'),
            stored_sales AS MATERIALIZED (FROM march)
        FROM @refresh_sales
    ),
    may AS (
        WITH branch_operations AS (FROM booked WHERE date_month <= '2020-05-31'),
            stored_sales AS MATERIALIZED (FROM april)
        FROM @refresh_sales
    ),
    june AS (
        WITH branch_operations AS (FROM booked WHERE date_month <= '2020-06-30'),
            stored_sales AS MATERIALIZED (FROM may)
        FROM @refresh_sales
    ),
    days AS (
        SELECT vsp, dt, coalesce(sum(warehouse), 0) AS warehouse, coalesce(sum(stored), 0) AS stored
        FROM (
            SELECT vsp, dt, expense_cnt AS warehouse FROM warehouse_sales
            UNION ALL BY NAME
            SELECT vsp, dt, expense_cnt AS stored FROM june
        )
        WHERE dt >= '2015-01-01'
        GROUP BY vsp, dt
    )
SELECT
    vsp,
    date_trunc('month', dt)::DATE AS month_start,
    sum(warehouse)::BIGINT AS warehouse_units,
    sum(stored)::BIGINT AS stored_units,
    sum(warehouse - stored)::BIGINT AS missed_units,
    count(*) FILTER (warehouse <> stored) AS differing_days,
    min(dt) FILTER (warehouse <> stored) AS first_differing_dt
FROM days
GROUP BY ALL
