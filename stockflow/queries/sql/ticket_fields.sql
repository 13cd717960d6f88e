-- The six labelled fields of each ticket.
SELECT
    row_no,
    coalesce(TRY_CAST(regexp_extract(full_desc, 'Количество: ([0-9]+)', 1) AS BIGINT), 0)
        AS order_count,
    coalesce(TRY_CAST(regexp_extract(full_desc, 'Остаток: ([0-9]+) Отделение:', 1) AS BIGINT), 0)
        AS balance,
    nullif(regexp_extract(full_desc, 'Отделение: ([^\t-\r\x{85}\pZ]{3,15})', 1), '') AS vsp_src,
    nullif(regexp_extract(full_desc, 'Телефон: (.+) Здание:', 1), '') AS phone,
    nullif(regexp_extract(full_desc, 'Причина: (.+) Остаток:', 1), '') AS reason,
    regexp_replace(nullif(regexp_extract(full_desc, 'Здание: (.+)', 1), ''), 'Заказ SIM-карт.+', '')
        AS address
FROM ticket_export
