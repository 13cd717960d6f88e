-- Deliveries that share a branch, a day and a count.
SELECT
    vsp,
    dt,
    delivery_cnt,
    count(*) AS deliveries,
    min(id) AS first_id,
    max(id) AS last_id,
    (sum(delivery_cnt) - delivery_cnt)::DECIMAL(18, 2) AS uncounted
FROM stored_deliveries
WHERE vsp IS NOT NULL AND dt IS NOT NULL AND delivery_cnt IS NOT NULL
GROUP BY vsp, dt, delivery_cnt
HAVING count(*) > 1
