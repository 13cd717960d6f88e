-- Each row of the courier's report as a typed delivery with its request's branch.
-- uses: day_first_times
SELECT
    row_no,
    nullif(sheet.id, '') AS id,
    moment::DATE AS dt,
    dep_id,
    vsp,
    CASE
        WHEN nullif(amount, '') IS NULL THEN 0
        WHEN replace(amount, ',00', '') SIMILAR TO '-?[0-9]{1,16}'
            THEN replace(amount, ',00', '')::DECIMAL(30, 0) * 0.05
    END::DECIMAL(18, 2) AS delivery_cnt,
    1 AS delivery_type,
    nullif(delivery_state, '') || ';' || nullif(order_status, '') AS status,
    CASE WHEN delivery_state IN ('Завершено', 'Доставлен') OR order_status = 'Доставлен' THEN 1 END
        AS is_delivered
FROM urgent_delivery_sheet AS sheet
LEFT JOIN day_first_times ON text = sheet.dt
LEFT JOIN stored_requests AS request ON request.id = nullif(sheet.id, '')
