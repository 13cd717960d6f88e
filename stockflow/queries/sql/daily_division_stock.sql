-- Each division's stock on every day.
-- uses: calendar_stock
SELECT
    vsp[:4] AS division,
    dt,
    count(*) AS branches,
    sum(balance)::DECIMAL(18, 2) AS stock,
    count(*) FILTER (balance = 0) AS empty_branches
FROM calendar_stock
GROUP BY ALL
