-- Each branch's trading (phase 0) and deliveries (phase 1) per day.
WITH
    sold AS (SELECT vsp, dt, sum(expense_cnt) AS sales FROM stored_sales GROUP BY ALL),
    reported AS (
        SELECT vsp, dttm::DATE AS dt, balance
        FROM stored_requests
        QUALIFY row_number() OVER (PARTITION BY vsp, dttm::DATE ORDER BY dttm DESC, id DESC) = 1
    ),
    steps AS (
        SELECT
            vsp,
            dt,
            0 AS phase,
            coalesce(sales, 0)::BIGINT AS sales,
            0::DECIMAL(18, 2) AS delivery,
            coalesce(balance, 0) AS order_balance,
            (balance IS NOT NULL)::INTEGER AS is_order_balance
        FROM sold FULL JOIN reported USING (vsp, dt)
        UNION ALL
        SELECT vsp, dt, 1, 0, coalesce(sum(DISTINCT delivery_cnt), 0)::DECIMAL(18, 2), 0, 0
        FROM stored_deliveries
        GROUP BY vsp, dt
    )
FROM steps WHERE vsp IS NOT NULL AND dt > DATE '2015-01-01'
