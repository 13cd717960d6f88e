-- Open urgent requests with everything the review shows but computed stock and flags.
-- uses: open_requests
SELECT
    open_requests.*,
    order_count,
    balance AS balance_from_order,
    (SELECT sum(delivery_cnt) FROM stored_deliveries WHERE vsp = open_requests.vsp)::DECIMAL(18, 2)
        AS delivery_all,
    open_requests.dttm::DATE AS dt
FROM open_requests JOIN stored_requests USING (id)
WHERE order_type = 0
