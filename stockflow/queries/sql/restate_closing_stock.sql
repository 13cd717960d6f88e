-- The snapshot of 2020-03-20 before and after tickets and sales are reloaded from 2020-03-01.
-- uses: parse_tickets, clean_auto_deliveries, warehouse_sales
WITH
    tickets AS (
        SELECT DISTINCT ON (id) * EXCLUDE (row_no, reason, tb)
        FROM parse_tickets
        WHERE id IS NOT NULL AND dttm >= '2020-03-01'
        ORDER BY row_no DESC
    ),
    requests AS MATERIALIZED (
        FROM stored_requests ANTI JOIN tickets USING (id) UNION ALL FROM tickets
    ),
    couriers AS (WITH stored_requests AS (FROM requests) FROM @clean_urgent_deliveries),
    parcels AS (
        SELECT DISTINCT ON (id) * EXCLUDE (row_no, is_delivered)
        FROM (FROM clean_auto_deliveries UNION ALL FROM couriers)
        WHERE id IS NOT NULL
        ORDER BY delivery_type DESC, row_no DESC
    ),
    deliveries AS MATERIALIZED (
        FROM stored_deliveries ANTI JOIN parcels USING (id) UNION ALL FROM parcels
    ),
    batch AS (FROM warehouse_sales WHERE dt >= '2020-03-01'),
    reloaded AS MATERIALIZED (
        FROM stored_sales WHERE dt IS NULL OR dt < '2020-03-01' OR NOT EXISTS (FROM batch)
        UNION ALL
        FROM batch
    ),
    closing AS (
        -- One row without a branch in each table makes the ledger end on that day.
        WITH
            stored_requests AS (
                FROM requests WHERE dttm < '2020-03-21'
                UNION ALL BY NAME SELECT TIMESTAMP '2020-03-20' AS dttm
            ),
            stored_deliveries AS (FROM deliveries UNION ALL BY NAME SELECT DATE '2020-03-20' AS dt),
            stored_sales AS (FROM reloaded UNION ALL BY NAME SELECT DATE '2020-03-20' AS dt)
        SELECT vsp, balance AS new_balance FROM @closing_stock
    ),
    saved AS (
        SELECT vsp, sum(balance)::DECIMAL(18, 2) AS old_balance
        FROM stored_balances
        WHERE dt = '2020-03-20'
        GROUP BY vsp
    )
SELECT
    *,
    (SELECT coalesce(sum(order_count), 0) FROM requests WHERE vsp = own.vsp)::BIGINT AS requested,
    (
        SELECT coalesce(sum(delivery_cnt), 0)
        FROM deliveries
        WHERE vsp = own.vsp AND dt BETWEEN '2020-03-01' AND '2020-03-20'
    )::DECIMAL(18, 2) AS delivered,
    (
        SELECT coalesce(sum(expense_cnt), 0)
        FROM reloaded
        WHERE vsp = own.vsp AND dt BETWEEN '2020-03-01' AND '2020-03-20'
    )::BIGINT AS sold
FROM (FROM saved FULL JOIN closing USING (vsp)) AS own
