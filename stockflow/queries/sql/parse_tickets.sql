-- Each exported ticket as a typed request.
-- uses: ticket_fields, day_first_times
SELECT
    row_no,
    nullif(id, '') AS id,
    moment AS dttm,
    nullif(dep_id, '') AS dep_id,
    CASE
        WHEN len(pieces) >= 3 THEN concat(
            if(pieces[2] SIMILAR TO '[0-9]+', repeat('0', 4 - length(pieces[2])), ''), pieces[2],
            '_',
            if(pieces[3] SIMILAR TO '[0-9]+', repeat('0', 5 - length(pieces[3])), ''), pieces[3]
        )
        WHEN len(pieces) = 2 THEN pieces[1] || '_' || pieces[2]
        ELSE vsp_src
    END AS vsp,
    order_count,
    balance,
    if(short_desc = 'Заказ SIM-карт', 0, 1) AS order_type,
    nullif(status, '') AS status,
    address,
    nullif(regexp_extract(client, ' ([a-zA-Zа-яА-Я\- ]+)', 1), '') AS client_short,
    phone,
    reason,
    nullif(tb, '') AS tb
FROM ticket_export
JOIN (SELECT *, string_split(vsp_src, '-') AS pieces FROM ticket_fields) USING (row_no)
LEFT JOIN day_first_times ON text = ticket_export.dttm
