-- Open urgent requests judged by the request, the delivery and the stock that preceded each.
-- uses: requests_under_review, stock_before_request, previous_request
WITH judged AS (
    SELECT DISTINCT ON (own.id)
        own.* EXCLUDE (id_prev_14, id_prev_delivery, dt_prev_delivery, count_prev_delivery),
        stock.calc_balance,
        previous.prev_id AS id_prev_14,
        parcel.id AS id_prev_delivery,
        parcel.dt AS dt_prev_delivery,
        parcel.delivery_cnt AS count_prev_delivery
    FROM requests_under_review AS own
    JOIN previous_request AS previous ON previous.id = own.id
    JOIN stock_before_request AS stock ON stock.id = own.id
    LEFT JOIN stored_deliveries AS parcel ON parcel.vsp = own.vsp AND parcel.dt < own.dt
    ORDER BY parcel.dt DESC, parcel.id DESC
)
SELECT
    id, dttm, dep_id, vsp, status, address, client_short, phone, order_count, balance_from_order,
    calc_balance, id_prev_14, id_prev_delivery, dt_prev_delivery, count_prev_delivery,
    delivery_all, sales_all, sales_current, sales_prev1, sales_prev2, dt,
    concat(
        if(id_prev_14 IS NOT NULL, 'repeat; ', ''),
        if(last_day(dt_prev_delivery) = last_day(dt), 'delivered_this_month; ', ''),
        if(calc_balance > 90 AND calc_balance >= 1.5 * balance_from_order, 'surplus; ', '')
    ) AS flags
FROM judged
