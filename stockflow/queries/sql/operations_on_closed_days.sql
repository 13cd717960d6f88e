-- Operations on days for which all of a branch's published hours are blank.
-- uses: keyed_operations
WITH closed AS (
    SELECT format('{:0>4}_{:0>5}', gosb, vsp) AS branch, dt
    FROM opening_hours
    GROUP BY ALL
    HAVING count(nullif(worktime, '')) = 0
)
SELECT
    vsp,
    dt,
    count(*) AS operation_rows,
    count(DISTINCT employee_id) AS employees,
    coalesce(sum(quantity), 0)::BIGINT AS quantity
FROM keyed_operations JOIN closed ON branch = vsp AND dt = date_report
GROUP BY vsp, dt
