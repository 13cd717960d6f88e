-- Active keys that the branch list or master data lacks.
-- uses: keyed_branch_list, master_addresses
WITH activity (vsp, dt, source) AS (
    SELECT vsp, dttm::DATE, 'requests' FROM stored_requests
    UNION ALL SELECT vsp, dt, 'deliveries' FROM stored_deliveries
    UNION ALL SELECT vsp, dt, 'sales' FROM stored_sales
)
FROM (
    SELECT
        vsp,
        EXISTS (FROM keyed_branch_list WHERE vsp_mod = vsp) AS in_list,
        EXISTS (FROM master_addresses WHERE vsp_mod = vsp) AS in_master,
        count(*) FILTER (source = 'requests') AS request_rows,
        count(*) FILTER (source = 'deliveries') AS delivery_rows,
        count(*) FILTER (source = 'sales') AS sales_rows,
        max(dt) AS last_dt
    FROM activity
    GROUP BY vsp
)
WHERE vsp IS NOT NULL AND NOT (in_list AND in_master)
