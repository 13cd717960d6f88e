-- The review as of 2020-03-20.
-- uses: requests_under_review, resume_ledger
WITH stocked AS (
    SELECT
        *,
        (
            SELECT last(balance ORDER BY step.dt, phase)
            FROM resume_ledger AS step
            WHERE step.vsp = own.vsp AND step.dt < own.latest_dt
        ) AS calc_balance
    FROM (SELECT *, max(dt) OVER (PARTITION BY vsp) AS latest_dt FROM requests_under_review) AS own
)
SELECT
    id, dttm, dep_id, vsp, status, address, client_short, phone, order_count, balance_from_order,
    calc_balance, id_prev_14, id_prev_delivery, dt_prev_delivery, count_prev_delivery,
    delivery_all, sales_all, sales_current, sales_prev1, sales_prev2, dt,
    concat(
        if(id_prev_14 IS NOT NULL, 'repeat; ', ''),
        if(last_day(dt_prev_delivery) = '2020-03-31', 'delivered_this_month; ', ''),
        if(calc_balance > 90 AND calc_balance >= 1.5 * balance_from_order, 'surplus; ', '')
    ) AS flags
FROM stocked
