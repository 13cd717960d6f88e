-- This and last month's activity as of 2020-03-20.
SELECT *
FROM (
    SELECT
        sum(if(dttm >= '2020-03-01', 1, 0))::BIGINT AS orders_current,
        sum(if(last_day(dttm) = '2020-02-29', 1, 0))::BIGINT AS orders_prev,
        strftime(max(dttm), '%d.%m.%Y') AS dt_order
    FROM stored_requests
)
POSITIONAL JOIN (
    SELECT
        sum(if(dt >= '2020-03-01', 1, 0))::BIGINT AS delivery_current,
        sum(if(last_day(dt) = '2020-02-29', 1, 0))::BIGINT AS delivery_prev,
        strftime(max(dt), '%d.%m.%Y') AS dt_delivery
    FROM stored_deliveries
)
POSITIONAL JOIN (SELECT strftime(max(dt), '%d.%m.%Y') AS dt_sales FROM stored_sales)
