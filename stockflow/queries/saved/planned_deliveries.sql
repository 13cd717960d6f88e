-- A planned delivery for each open urgent request that has none.
SELECT
    id,
    CAST(NULL AS DATE) AS dt,
    dep_id,
    vsp,
    order_count AS delivery_cnt,
    1 AS delivery_type,
    'planned' AS status
FROM requests ANTI JOIN deliveries USING (id)
WHERE order_type = 0 AND status NOT IN ('Закрыто', 'Выполнено')
