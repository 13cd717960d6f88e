-- Each row of the automatic-replenishment sheet as a typed delivery.
SELECT
    row_no,
    nullif(id, '') AS id,
    CASE WHEN dt SIMILAR TO '\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?' AND dt >= '0001'
        THEN TRY_CAST(dt[:10] AS DATE)
    END AS dt,
    nullif(dep_id, '') AS dep_id,
    regexp_replace(
        CASE WHEN contains(vsp, '/')
            THEN repeat('0', 4 - length(p.d)) || p.d || '_' || repeat('0', 5 - length(p.u)) || p.u
            ELSE nullif(vsp, '')
        END,
        '^0029',
        '8647'
    ) AS vsp,
    TRY_CAST(delivery_cnt::DECIMAL(30, 2) * if(delivery_cnt < 40, 100, 1) AS DECIMAL(18, 2))
        AS delivery_cnt,
    0 AS delivery_type,
    nullif(status, '') AS status,
    CASE WHEN delivery_cnt > 0 THEN 1 END AS is_delivered
FROM (SELECT *, regexp_extract(vsp, '(?s)^(.*)/(.*)$', ['d', 'u']) AS p FROM auto_delivery_sheet)
