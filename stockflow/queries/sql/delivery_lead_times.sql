-- Waits from request to delivery, per division and kind.
WITH
    waits AS (
        SELECT
            request.vsp[:4] AS division,
            order_type,
            delivery.id AS delivery_id,
            if(dt >= dttm::DATE, dt - dttm::DATE, NULL)::INTEGER AS wait
        FROM stored_requests AS request LEFT JOIN stored_deliveries AS delivery USING (id)
        WHERE request.vsp IS NOT NULL AND dttm IS NOT NULL
    )
SELECT
    division,
    order_type,
    count(*) AS requests,
    count(delivery_id) AS served,
    count(wait) AS timed,
    avg(wait) AS mean_days,
    list(wait ORDER BY wait NULLS LAST)[(count(wait) + 1) // 2] AS median_days,
    list(wait ORDER BY wait NULLS LAST)[(9 * count(wait) + 9) // 10] AS p90_days
FROM waits
GROUP BY division, order_type
