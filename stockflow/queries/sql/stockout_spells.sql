-- Runs of consecutive days without stock.
-- uses: horizon, calendar_stock
SELECT
    vsp,
    min(dt) AS first_dt,
    max(dt) AS last_dt,
    count(*)::INTEGER AS day_count,
    (sum(sales) - first(sales ORDER BY dt))::BIGINT AS sold_meanwhile,
    max(dt) = (FROM horizon) AS ongoing
FROM (
    SELECT *, dt - (row_number() OVER (PARTITION BY vsp ORDER BY dt))::INTEGER AS spell
    FROM calendar_stock
    WHERE balance = 0
)
GROUP BY vsp, spell
