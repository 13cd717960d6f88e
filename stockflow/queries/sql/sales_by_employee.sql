-- Cards sold per day, named employee, raw branch code and position.
-- uses: keyed_operations
SELECT
    date_report AS dt,
    tab_num,
    urf_code_uni AS vsp,
    sum(quantity)::BIGINT AS expense_cnt,
    0 AS expense_type,
    employee_fio AS fio,
    employee_position_gr AS pos_gr
FROM keyed_operations
WHERE is_card_sale AND date_month >= DATE '2015-01-01'
GROUP BY ALL
