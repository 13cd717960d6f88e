-- The ledger, walked one step at a time.
-- uses: horizon, stock_steps
WITH RECURSIVE
    steps AS (
        SELECT *, row_number() OVER (PARTITION BY vsp ORDER BY dt, phase) AS n
        FROM stock_steps
        WHERE dt <= (FROM horizon)
    ),
    walk (vsp, n, balance, real_balance) AS (
        SELECT DISTINCT vsp, 0::BIGINT, 0::DECIMAL(18, 2), NULL::DECIMAL(18, 2) FROM steps
        UNION ALL
        SELECT
            steps.vsp,
            steps.n,
            greatest(0, if(is_order_balance = 1, order_balance, balance + delivery - sales)),
            if(steps.n > 1, balance + delivery - sales, NULL)
        FROM walk JOIN steps ON steps.vsp = walk.vsp AND steps.n = walk.n + 1
    )
SELECT * EXCLUDE (n) FROM steps JOIN walk USING (vsp, n)
