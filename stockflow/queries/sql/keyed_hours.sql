-- Opening hours with the key of their RRR_division_unit name.
SELECT
    * EXCLUDE (p),
    CASE WHEN contains(vsp_name[5:], '_')
        THEN repeat('0', 4 - length(p.d)) || p.d || '_' || repeat('0', 5 - length(p.u)) || p.u
    END AS vsp_mod
FROM (SELECT *, regexp_extract(vsp_name, '(?s)^....(.*)_(.*)$', ['d', 'u']) AS p FROM opening_hours)
