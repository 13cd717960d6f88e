-- Each branch's stock against its last four weeks of sales.
-- uses: horizon, stock_ledger
WITH branches AS (
    SELECT
        vsp,
        last(balance ORDER BY dt, phase) AS stock,
        greatest(0, sum(sales) FILTER (dt >= (FROM horizon) - 27))::BIGINT AS sold_28,
        (
            SELECT coalesce(sum(delivery_cnt), 0)::DECIMAL(18, 2)
            FROM stored_deliveries AS due
            WHERE due.vsp = stock_ledger.vsp AND due.dt > (FROM horizon) AND delivery_cnt > 0
        ) AS incoming
    FROM stock_ledger
    GROUP BY vsp
)
SELECT
    vsp,
    stock,
    sold_28,
    28 * stock::DOUBLE / nullif(sold_28, 0) AS cover_days,
    incoming,
    greatest(0, ceil((sold_28 - stock - incoming)::DOUBLE / 100))::BIGINT AS packs
FROM branches
