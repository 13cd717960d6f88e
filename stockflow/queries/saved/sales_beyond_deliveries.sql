-- Branches by how far their sales since a day exceed what they were delivered.
WITH sold AS (
    SELECT vsp, coalesce(sum(expense_cnt), 0) AS sold
    FROM sales
    WHERE dt >= :since AND vsp IS NOT NULL
    GROUP BY vsp
),
received AS (
    SELECT vsp, sum(delivery_cnt) AS cards
    FROM deliveries
    WHERE dt >= :since
    GROUP BY vsp
)
SELECT
    vsp,
    sold,
    CAST(coalesce(cards, 0) AS DECIMAL(18, 2)) AS delivered,
    CAST(sold - coalesce(cards, 0) AS DECIMAL(18, 2)) AS gap
FROM sold LEFT JOIN received USING (vsp)
ORDER BY gap DESC, vsp
