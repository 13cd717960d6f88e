-- The first branch open on 2020-04-05 along each branch's chain of neighbours.
-- uses: master_addresses
WITH RECURSIVE
    links AS (
        SELECT DISTINCT ON (vsp_mod)
            vsp_mod AS source, near_key, if(isfinite(near_vsp_dist), near_vsp_dist, NULL) AS km
        FROM master_addresses
        WHERE near_key <> vsp_mod
        ORDER BY km NULLS LAST, near_key
    ),
    on_duty AS (
        SELECT DISTINCT format('{:0>4}_{:0>5}', gosb, vsp) AS duty_vsp
        FROM opening_hours
        WHERE dt = DATE '2020-04-05' AND worktime <> ''
    ),
    branches AS (SELECT DISTINCT vsp_mod FROM master_addresses WHERE vsp_mod IS NOT NULL),
    walk (vsp_mod, duty_vsp, hops, distance, visited) AS (
        SELECT vsp_mod, vsp_mod, 0, 0::DOUBLE, [vsp_mod] FROM branches
        UNION ALL
        SELECT vsp_mod, near_key, hops + 1, distance + km, list_append(visited, near_key)
        FROM walk JOIN links ON source = duty_vsp ANTI JOIN on_duty USING (duty_vsp)
        WHERE NOT list_contains(visited, near_key)
    )
SELECT vsp_mod, duty_vsp, hops, round(distance, 10) AS distance
FROM branches LEFT JOIN (FROM walk SEMI JOIN on_duty USING (duty_vsp)) USING (vsp_mod)
