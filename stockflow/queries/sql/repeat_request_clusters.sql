-- Urgent requests with all the requests that they can reach by the repeat rule.
WITH RECURSIVE
    urgent AS (SELECT id, vsp, dep_id, dttm::DATE AS dt FROM stored_requests WHERE order_type = 0),
    links AS (
        SELECT own.id AS source, other.id AS target
        FROM urgent AS own
        JOIN urgent AS other
            ON (own.vsp = other.vsp OR own.dep_id = other.dep_id) AND abs(own.dt - other.dt) <= 14
    ),
    reach (id, member) AS (
        SELECT id, id FROM urgent
        UNION
        SELECT id, target FROM reach JOIN links ON source = member
    )
SELECT
    reach.id,
    min(member) AS cluster_id,
    count(*) AS cluster_size,
    min(dt) AS first_dt,
    max(dt) AS last_dt
FROM reach JOIN urgent ON urgent.id = member
GROUP BY reach.id
