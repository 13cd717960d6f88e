-- Reported stock against the balance of the step before, per branch.
-- uses: stock_ledger
WITH checked AS (
    SELECT
        *,
        lag(balance) OVER (PARTITION BY vsp ORDER BY dt, phase) AS expected,
        expected - order_balance AS gap
    FROM stock_ledger
    QUALIFY is_order_balance = 1 AND real_balance IS NOT NULL
)
SELECT
    vsp,
    count(*) AS checks,
    sum(gap)::DECIMAL(18, 2) AS net_gap,
    avg(abs(gap))::DOUBLE AS mean_abs_gap,
    max(gap)::DECIMAL(18, 2) AS max_gap,
    last(dt ORDER BY gap, dt) AS max_gap_dt,
    count(*) FILTER (expected > 90 AND expected >= 1.5 * order_balance) AS doubtful
FROM checked
GROUP BY vsp
