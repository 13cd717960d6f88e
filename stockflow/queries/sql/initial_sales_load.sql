-- Monthly totals of a sales table filled from all warehouse history.
-- uses: warehouse_sales
SELECT
    date_trunc('month', dt)::DATE AS month_start,
    count(*) AS sales_rows,
    count(DISTINCT vsp) AS branches,
    count(DISTINCT tab_num) AS employees,
    coalesce(sum(expense_cnt), 0)::BIGINT AS units
FROM warehouse_sales
WHERE dt >= DATE '2015-01-01'
GROUP BY ALL
