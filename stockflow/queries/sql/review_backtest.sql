-- Past urgent requests by month and by the flags they would have had.
-- uses: previous_request, stock_before_request
WITH judged AS (
    SELECT
        date_trunc('month', dttm)::DATE AS month_start,
        prev_id IS NOT NULL AS is_repeat,
        EXISTS (
            FROM stored_deliveries AS parcel
            WHERE parcel.vsp = request.vsp
                AND parcel.dt >= date_trunc('month', dttm)
                AND parcel.dt < dttm::DATE
        ) AS delivered_this_month,
        (calc_balance > 90 AND calc_balance >= 1.5 * reported) IS TRUE AS is_surplus,
        order_count,
        id IN (SELECT id FROM stored_deliveries) AS is_served
    FROM stored_requests AS request
    JOIN previous_request USING (id)
    JOIN stock_before_request USING (id)
    WHERE order_type = 0 AND dttm IS NOT NULL
)
SELECT
    * EXCLUDE (order_count, is_served),
    count(*) AS requests,
    sum(order_count)::BIGINT AS cards,
    count(*) FILTER (is_served) AS served
FROM judged
GROUP BY ALL
