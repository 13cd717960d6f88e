-- Monthly cards and sellers at four grains.
WITH placed AS (
    SELECT
        date_trunc('month', dt)::DATE AS month_start,
        coalesce(tb, 'unknown') AS tb,
        vsp[:4] AS division,
        stored_sales.*
    FROM stored_sales LEFT JOIN divisions ON format('{:0>4}', gosb) = vsp[:4]
    WHERE dt IS NOT NULL AND vsp IS NOT NULL
)
SELECT
    month_start,
    CASE
        WHEN tb IS NULL THEN 'network'
        WHEN division IS NULL THEN 'region'
        WHEN vsp IS NULL THEN 'division'
        ELSE 'branch'
    END AS grain,
    tb,
    division,
    vsp,
    coalesce(sum(expense_cnt), 0)::BIGINT AS units,
    count(DISTINCT tab_num) AS sellers
FROM placed
GROUP BY month_start, ROLLUP (tb, division, vsp)
