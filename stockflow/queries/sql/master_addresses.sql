-- Master data with keys and a composed address.
WITH
    parts AS (
        SELECT
            code,
            regexp_replace(code[4:7], '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g') AS d,
            regexp_replace(code[8:], '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g') AS u
        FROM (SELECT DISTINCT unnest([vsp_code, near_vsp]) AS code FROM branch_master)
    ),
    coded AS (
        SELECT
            code, repeat('0', 4 - length(d)) || d || '_' || repeat('0', 5 - length(u)) || u AS vsp
        FROM parts
    ),
    cleaned AS (
        SELECT
            nullif(COLUMNS(* EXCLUDE (house, near_vsp_dist)), ''),
            replace(nullif(house, ''), '''', '') AS house,
            near_vsp_dist
        FROM branch_master
    )
SELECT
    vsp_code, own.vsp AS vsp_mod, subj_rf, city, street, house, address_add, ul_address,
    nullif(concat_ws(', ', city, street, nullif(house, '')), '') AS fact_address,
    neighbour.vsp AS near_key,
    near_vsp_dist
FROM cleaned
LEFT JOIN coded AS own ON own.code = vsp_code
LEFT JOIN coded AS neighbour ON neighbour.code = near_vsp
