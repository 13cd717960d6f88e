-- Stock on every calendar day, with and without the parcels that have not arrived.
-- uses: horizon, calendar_stock
WITH
    parcels AS MATERIALIZED (
        SELECT *, (SELECT min(outcome) FROM delivery_statuses WHERE status = own.status) AS outcome
        FROM stored_deliveries AS own
    ),
    corrected AS (
        -- A parcel without a branch moves no stock, yet still counts towards the ledger's end.
        WITH stored_deliveries AS (
            SELECT * REPLACE (if(outcome IN ('cancelled', 'on_the_way'), NULL, vsp) AS vsp)
            FROM parcels
        )
        SELECT vsp, dt, balance AS corrected FROM @calendar_stock
    ),
    days AS (
        SELECT vsp, dt, balance, balance - coalesce(corrected, 0) AS excess
        FROM calendar_stock LEFT JOIN corrected USING (vsp, dt)
    ),
    counted AS (FROM parcels WHERE dt > DATE '2015-01-01' AND dt <= (FROM horizon))
SELECT
    vsp,
    last(balance ORDER BY dt) AS stock,
    last(balance - excess ORDER BY dt)::DECIMAL(18, 2) AS corrected_stock,
    last(excess ORDER BY dt)::DECIMAL(18, 2) AS undelivered,
    greatest(max(excess), 0)::DECIMAL(18, 2) AS peak_undelivered,
    count(*) FILTER (excess > 0) AS overstated_days,
    (SELECT count(*) FROM counted WHERE vsp = days.vsp AND outcome = 'cancelled')
        AS cancelled_parcels,
    (SELECT count(*) FROM counted WHERE vsp = days.vsp AND outcome = 'on_the_way')
        AS on_the_way_parcels,
    (SELECT count(*) FROM counted WHERE vsp = days.vsp AND outcome IS NULL) AS unknown_parcels
FROM days
GROUP BY vsp
