-- Sellers in the first three places of each division and month.
WITH sellers AS (
    SELECT
        date_trunc('month', dt)::DATE AS month_start,
        vsp[:4] AS division,
        tab_num,
        sum(expense_cnt)::BIGINT AS units
    FROM stored_sales
    WHERE dt IS NOT NULL AND vsp IS NOT NULL AND tab_num IS NOT NULL
    GROUP BY ALL
)
SELECT
    *,
    (rank() OVER (PARTITION BY month_start, division ORDER BY units DESC))::INTEGER AS place,
    units / sum(units) OVER (PARTITION BY month_start, division) AS share
FROM sellers
WHERE units > 0
QUALIFY place <= 3
