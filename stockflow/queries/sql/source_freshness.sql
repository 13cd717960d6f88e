-- How far each stored table reaches.
WITH reach (table_name, row_count, dated_rows, first_dt, last_dt) AS (
    SELECT 'requests', count(*), count(dttm), min(dttm)::DATE, max(dttm)::DATE FROM stored_requests
    UNION ALL SELECT 'deliveries', count(*), count(dt), min(dt), max(dt) FROM stored_deliveries
    UNION ALL SELECT 'sales', count(*), count(dt), min(dt), max(dt) FROM stored_sales
)
SELECT
    table_name,
    row_count,
    row_count - dated_rows AS undated_rows,
    first_dt,
    last_dt,
    min(last_dt) OVER () AS horizon,
    (last_dt - horizon)::INTEGER AS days_ahead,
    if(table_name = 'sales', coalesce(last_dt - 14, DATE '2015-01-01'), NULL) AS reload_start
FROM reach
