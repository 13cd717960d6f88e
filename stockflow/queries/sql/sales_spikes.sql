-- Branch days that sold over twice the best of the 28 days before.
WITH daily AS (
    SELECT vsp, dt, coalesce(sum(expense_cnt), 0)::BIGINT AS units FROM stored_sales GROUP BY ALL
)
SELECT
    own.*,
    sum(past.units)::BIGINT AS prior_units,
    max(past.units) AS prior_max,
    own.units / max(past.units) AS ratio
FROM daily AS own JOIN daily AS past ON past.vsp = own.vsp AND own.dt - past.dt BETWEEN 1 AND 28
WHERE own.units >= 40
GROUP BY own.vsp, own.dt, own.units
HAVING own.units > 2 * max(past.units) AND count(*) FILTER (past.units > 0) >= 7
