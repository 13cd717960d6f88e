-- The 200 branches that sold most beyond their deliveries since 2020-01-01.
WITH totals AS (
    SELECT
        vsp,
        coalesce(sum(expense_cnt), 0)::BIGINT AS sold,
        (
            SELECT coalesce(sum(delivery_cnt), 0)::DECIMAL(18, 2)
            FROM stored_deliveries AS delivery
            WHERE delivery.vsp = stored_sales.vsp AND delivery.dt >= DATE '2020-01-01'
        ) AS delivered
    FROM stored_sales
    WHERE vsp IS NOT NULL AND dt >= DATE '2020-01-01'
    GROUP BY vsp
)
SELECT
    row_number() OVER (ORDER BY sold - delivered DESC, vsp) AS row_num,
    *,
    (sold - delivered)::DECIMAL(18, 2) AS gap
FROM totals
QUALIFY row_num <= 200
