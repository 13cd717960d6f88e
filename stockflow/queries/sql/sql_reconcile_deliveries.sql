-- Deliveries that have a request, with its branch filled in, and one for each fulfilled request.
WITH
    kept AS (
        SELECT own.*, request.vsp AS request_vsp
        FROM stored_deliveries AS own JOIN stored_requests AS request USING (id)
    ),
    added AS (
        SELECT id, vsp, if(order_type = 0, 1, 0) AS delivery_type
        FROM stored_requests ANTI JOIN stored_deliveries USING (id)
        WHERE status = 'Выполнено'
    )
SELECT
    *,
    (SELECT count(*) FROM stored_deliveries) - (SELECT count(*) FROM kept) AS deleted_rows,
    (SELECT count(request_vsp) FROM kept WHERE vsp IS NULL) AS updated_rows,
    (SELECT count(*) FROM added) AS inserted_rows
FROM (
    SELECT * EXCLUDE (request_vsp) REPLACE (coalesce(vsp, request_vsp) AS vsp) FROM kept
    UNION ALL BY NAME
    FROM added
)
