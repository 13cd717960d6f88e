-- Branch keys with all the keys that they can reach through shared departments.
WITH RECURSIVE
    ties AS (SELECT DISTINCT vsp, dep_id FROM stored_requests WHERE vsp IS NOT NULL),
    uses AS (SELECT vsp AS member, count(*) AS requests FROM stored_requests GROUP BY vsp),
    reach (vsp, member) AS (
        SELECT vsp, vsp FROM ties
        UNION
        SELECT reach.vsp, other.vsp
        FROM reach JOIN ties AS own ON own.vsp = member JOIN ties AS other USING (dep_id)
    )
SELECT
    vsp,
    min(member) AS group_vsp,
    count(*) AS group_size,
    first(member ORDER BY requests DESC, member) AS main_vsp
FROM reach JOIN uses USING (member)
GROUP BY vsp
