-- A bare delivery for each fulfilled request that has none.
SELECT IF(order_type = 0, 1, 0) AS delivery_type, vsp, id
FROM requests ANTI JOIN deliveries USING (id)
WHERE status = 'Выполнено'
