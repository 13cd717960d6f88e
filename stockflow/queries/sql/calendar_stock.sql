-- Each branch's stock and sales on every day from its first activity through the ledger's end.
-- uses: horizon, stock_ledger
WITH
    active AS (
        SELECT vsp, dt, last(balance ORDER BY phase) AS balance, sum(sales) AS sales
        FROM stock_ledger
        GROUP BY ALL
    ),
    calendar AS (
        SELECT vsp, unnest(generate_series(min(dt), (FROM horizon), INTERVAL 1 DAY))::DATE AS dt
        FROM active
        GROUP BY vsp
    )
SELECT calendar.*, balance, if(active.dt = calendar.dt, sales, 0) AS sales
FROM calendar ASOF JOIN active ON active.vsp = calendar.vsp AND active.dt <= calendar.dt
