-- The last day for which all three stored tables are complete.
SELECT least(
    (SELECT max(dttm)::DATE FROM stored_requests),
    (SELECT max(dt) FROM stored_deliveries),
    (SELECT max(dt) FROM stored_sales)
) AS end_dt
