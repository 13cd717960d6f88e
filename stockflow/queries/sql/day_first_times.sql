-- The local time that each day-first text of the tickets and the courier's report stands for.
SELECT
    text,
    TRY_CAST(
        concat(
            if(length(p.y) = 2, '20', ''), p.y, '-', p.m, '-', p.d, ' ',
            lpad(p.h, 2, '0'), ':', lpad(p.i, 2, '0'), ':', lpad(p.s, 2, '0')
        ) AS TIMESTAMP
    ) AS moment
FROM (
    SELECT
        text,
        regexp_extract(
            text,
            '^(\d\d?)\.(\d\d?)\.(\d{4}|\d\d)(?: (\d\d?):(\d\d)(?::(\d\d))?)?$',
            ['d', 'm', 'y', 'h', 'i', 's']
        ) AS p
    FROM (SELECT dttm AS text FROM ticket_export UNION SELECT dt FROM urgent_delivery_sheet)
)
WHERE p.y NOT IN ('', '0000') AND lpad(p.h, 2, '0') < '24' AND p.i < '60' AND p.s < '60'
