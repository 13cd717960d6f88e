-- The key of each region_division_unit code in the operations and in the branch list.
SELECT
    code,
    repeat('0', 4 - length(division)) || division || '_' || repeat('0', 5 - length(unit)) || unit
        AS branch
FROM (
    SELECT
        code,
        regexp_extract(code, '(?s)^[^_]*_(.*)_[^_]*$', 1)
            || regexp_extract(code, '^([^_]*)[^_]$', 1) AS division,
        regexp_extract(code, '[^_]*$') AS unit
    FROM (SELECT urf_code_uni AS code FROM branch_operations UNION SELECT urf_code FROM branch_list)
)
