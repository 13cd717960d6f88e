-- What a purge of old and empty sales removes and keeps in each month.
SELECT
    date_trunc('month', dt)::DATE AS month_start,
    count(*) FILTER (goes) AS deleted_rows,
    count(*) FILTER (NOT goes) AS kept_rows,
    coalesce(sum(expense_cnt) FILTER (NOT goes), 0)::BIGINT AS kept_units
FROM (SELECT *, (dt < DATE '2019-09-15' OR expense_cnt = 0) IS TRUE AS goes FROM stored_sales)
GROUP BY ALL
