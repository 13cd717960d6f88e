-- All card sales in the warehouse, in the shape of the sales table.
-- uses: keyed_operations
SELECT
    date_report AS dt,
    tab_num,
    vsp,
    0 AS expense_type,
    employee_position_gr AS pos_gr,
    sum(quantity)::BIGINT AS expense_cnt
FROM keyed_operations
WHERE is_card_sale
GROUP BY date_report, employee_id, tab_num, urf_code_uni, vsp, employee_position_gr
