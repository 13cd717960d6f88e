-- Deliveries with a planned one for each open urgent request that had none.
WITH planned AS (
    SELECT id, NULL::DATE, dep_id, vsp, order_count::DECIMAL(18, 2), 1, 'planned'
    FROM stored_requests
    WHERE order_type = 0
        AND status NOT IN ('Закрыто', 'Выполнено')
        AND id NOT IN (SELECT id FROM stored_deliveries)
)
SELECT *, (SELECT count(*) FROM planned) AS affected
FROM (FROM stored_deliveries UNION ALL FROM planned)
