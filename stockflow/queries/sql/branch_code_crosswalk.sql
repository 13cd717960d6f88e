-- Every spelling of a branch code with its key and the number of sources that share the key.
-- uses: ticket_fields, parse_tickets, clean_auto_deliveries, keyed_operations
-- uses: keyed_branch_list, master_addresses, keyed_hours
WITH
    spellings (source_name, raw_code, vsp) AS (
        SELECT 'tickets', vsp_src, vsp FROM ticket_fields JOIN parse_tickets USING (row_no)
        UNION ALL
        SELECT 'auto_sheet', sheet.vsp, cleaned.vsp
        FROM auto_delivery_sheet AS sheet JOIN clean_auto_deliveries AS cleaned USING (row_no)
        UNION ALL SELECT 'operations', urf_code_uni, vsp FROM keyed_operations
        UNION ALL SELECT 'list', urf_code, vsp_mod FROM keyed_branch_list
        UNION ALL SELECT 'master', vsp_code, vsp_mod FROM master_addresses
        UNION ALL SELECT 'hours', vsp_name, vsp_mod FROM keyed_hours
    ),
    counted AS (SELECT *, count(*) AS row_count FROM spellings WHERE raw_code <> '' GROUP BY ALL)
SELECT
    *,
    (SELECT count(DISTINCT source_name) FROM counted WHERE vsp = own.vsp) AS source_count,
    (vsp SIMILAR TO '\d{4}_\d{5}') IS TRUE AS well_formed
FROM counted AS own
