-- Operations with their branch key, their employee's number and whether they sold a card.
-- uses: underscore_keys
SELECT
    branch_operations.*,
    regexp_replace(branch, '^0029', '8647') AS vsp,
    TRY_CAST(trunc(employee_id) AS HUGEINT)::VARCHAR AS tab_num,
    product_id IN (435, 557, 558, 559, 613, 635) AND operation_id IN (118, 268) AS is_card_sale
FROM branch_operations
LEFT JOIN underscore_keys ON code = urf_code_uni
