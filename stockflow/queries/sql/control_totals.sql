-- Rows, branches, last date and cards of each stored table.
WITH totals (table_name, row_count, branches, last_dt, total) AS (
    SELECT 'requests', count(*), count(DISTINCT vsp), max(dttm)::DATE, sum(order_count)::BIGINT
    FROM stored_requests
    UNION ALL
    SELECT 'deliveries', count(*), count(DISTINCT vsp), max(dt), sum(delivery_cnt)
    FROM stored_deliveries
    UNION ALL
    SELECT 'sales', count(*), count(DISTINCT vsp), max(dt), sum(expense_cnt)::BIGINT
    FROM stored_sales
    UNION ALL
    SELECT 'balances', count(*), count(DISTINCT vsp), max(dt), sum(balance) FROM stored_balances
)
SELECT * REPLACE (coalesce(total, 0)::DECIMAL(18, 2) AS total) FROM totals
