-- Opening stock, movements and closing stock per branch and active month.
-- uses: stock_ledger
SELECT
    vsp,
    date_trunc('month', dt)::DATE AS month_start,
    first(earlier ORDER BY dt, phase) AS opening,
    sum(delivery)::DECIMAL(18, 2) AS delivered,
    sum(sales)::BIGINT AS sold,
    sum(balance - (earlier + delivery - sales))::DECIMAL(18, 2) AS adjusted,
    last(balance ORDER BY dt, phase) AS closing
FROM (
    SELECT *, lag(balance, 1, 0) OVER (PARTITION BY vsp ORDER BY dt, phase) AS earlier
    FROM stock_ledger
)
GROUP BY ALL
