-- Open requests with a related request, the latest delivery and sales, as of 2020-03-20.
WITH
    delivered AS (
        SELECT DISTINCT ON (vsp)
            vsp, id AS id_prev_delivery, dt AS dt_prev_delivery, delivery_cnt AS count_prev_delivery
        FROM stored_deliveries
        ORDER BY dt DESC NULLS LAST, id DESC
    ),
    sold AS (
        SELECT
            vsp,
            sum(expense_cnt)::BIGINT AS sales_all,
            coalesce(sum(expense_cnt) FILTER (dt >= '2020-03-01'), 0)::BIGINT AS sales_current,
            coalesce(sum(expense_cnt) FILTER (last_day(dt) = '2020-02-29'), 0)::BIGINT
                AS sales_prev1,
            coalesce(sum(expense_cnt) FILTER (last_day(dt) = '2020-01-31'), 0)::BIGINT
                AS sales_prev2
        FROM stored_sales
        GROUP BY vsp
    )
SELECT
    own.* EXCLUDE (order_count, balance, order_type),
    (
        SELECT last(other.id ORDER BY other.dttm, other.id)
        FROM stored_requests AS other
        WHERE other.id <> own.id
            AND (other.vsp = own.vsp OR other.dep_id = own.dep_id)
            AND other.dttm >= own.dttm::DATE - 14
    ) AS id_prev_14,
    delivered.* EXCLUDE (vsp),
    sold.* EXCLUDE (vsp)
FROM stored_requests AS own
LEFT JOIN delivered ON delivered.vsp = own.vsp
LEFT JOIN sold ON sold.vsp = own.vsp
WHERE status NOT IN ('Закрыто', 'Выполнено')
