-- Every branch's saved balance, or the lack of one, against the ledger's stock on the same day.
-- uses: horizon, calendar_stock
WITH
    saved AS (
        SELECT vsp, dt, greatest(sum(balance), 0) AS cards FROM stored_balances GROUP BY vsp, dt
    ),
    compared AS (
        SELECT dt, cards, balance, coalesce(cards, 0) - coalesce(balance, 0) AS drift
        FROM saved FULL JOIN calendar_stock USING (vsp, dt)
    ),
    judged AS (
        SELECT
            dt,
            count(*) FILTER (drift <> 0) AS drifted,
            count(*) FILTER (cards IS NULL AND balance > 0) AS missing,
            coalesce(sum(balance) FILTER (cards IS NULL), 0)::DECIMAL(18, 2) AS missing_cards,
            sum(drift)::DECIMAL(18, 2) AS net_drift,
            (max(abs(drift)) FILTER (cards IS NOT NULL))::DECIMAL(18, 2) AS max_abs_drift
        FROM compared
        WHERE dt BETWEEN DATE '2015-01-01' AND (FROM horizon)
        GROUP BY dt
    )
FROM (SELECT dt, count(*) AS branches FROM saved GROUP BY dt) LEFT JOIN judged USING (dt)
