-- Each request with its branch's sales and deliveries of the 14 days before.
SELECT
    id,
    vsp,
    order_count,
    if(is_placed, coalesce(units, 0), NULL)::BIGINT AS sold,
    if(is_placed, day_count, NULL) AS selling_days,
    if(is_placed, coalesce(cards, 0), NULL)::DECIMAL(18, 2) AS delivered
FROM
    (
        SELECT *, dttm::DATE AS filed, vsp IS NOT NULL AND dttm IS NOT NULL AS is_placed
        FROM stored_requests
    ) AS request,
    LATERAL (
        SELECT sum(expense_cnt) AS units, count(DISTINCT dt) AS day_count
        FROM stored_sales
        WHERE stored_sales.vsp = request.vsp AND filed - dt BETWEEN 1 AND 14
    ),
    LATERAL (
        SELECT sum(delivery_cnt) AS cards
        FROM stored_deliveries
        WHERE stored_deliveries.vsp = request.vsp AND filed - dt BETWEEN 1 AND 14
    )
