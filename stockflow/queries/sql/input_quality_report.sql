-- One row per input row and fault.
-- uses: parse_tickets, clean_auto_deliveries, clean_urgent_deliveries
WITH cleaned (source_name, row_no, id, dt, cards, vsp) AS (
    SELECT 'tickets', row_no, id, dttm, order_count, vsp FROM parse_tickets
    UNION ALL SELECT 'auto_sheet', row_no, id, dt, delivery_cnt, vsp FROM clean_auto_deliveries
    UNION ALL SELECT 'urgent_sheet', row_no, id, dt, delivery_cnt, vsp FROM clean_urgent_deliveries
)
SELECT source_name, row_no, 'no_id' AS fault, id FROM cleaned WHERE id IS NULL
UNION ALL
SELECT source_name, row_no, 'superseded', id FROM cleaned AS own
WHERE EXISTS (
    FROM cleaned WHERE source_name = own.source_name AND id = own.id AND row_no > own.row_no
)
UNION ALL
SELECT source_name, row_no, 'bad_date', id FROM cleaned WHERE dt IS NULL
UNION ALL
SELECT source_name, row_no, 'bad_quantity', id FROM cleaned WHERE (cards > 0) IS NOT TRUE
UNION ALL
SELECT source_name, row_no, 'bad_branch', id FROM cleaned
WHERE source_name <> 'urgent_sheet' AND (vsp SIMILAR TO '\d{4}_\d{5}') IS NOT TRUE
UNION ALL
SELECT source_name, row_no, 'unknown_request', id
FROM cleaned ANTI JOIN stored_requests USING (id) ANTI JOIN ticket_export USING (id)
WHERE source_name <> 'tickets' AND id IS NOT NULL
