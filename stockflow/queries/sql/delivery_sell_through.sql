-- The day on which running sales reach each delivery's running total.
WITH
    parcels AS (
        SELECT
            id,
            vsp,
            dt,
            delivery_cnt,
            (sum(delivery_cnt) OVER (PARTITION BY vsp ORDER BY dt, id))::DECIMAL(18, 2)
                AS delivered_so_far
        FROM stored_deliveries
        WHERE vsp IS NOT NULL AND dt IS NOT NULL AND delivery_cnt > 0
    ),
    sold AS (
        SELECT DISTINCT vsp, dt, sum(expense_cnt) OVER (PARTITION BY vsp ORDER BY dt) AS so_far
        FROM stored_sales
        WHERE expense_cnt > 0 AND dt >= (SELECT min(dt) FROM parcels WHERE vsp = stored_sales.vsp)
    )
SELECT *, (sold_out_dt - dt)::INTEGER AS days_to_sell
FROM (
    SELECT
        *,
        (
            SELECT min(greatest(sold.dt, parcels.dt))
            FROM sold
            WHERE sold.vsp = parcels.vsp AND so_far >= delivered_so_far
        ) AS sold_out_dt
    FROM parcels
)
