-- Each branch's three latest deliveries.
SELECT
    vsp,
    (row_number() OVER (PARTITION BY vsp ORDER BY dt DESC NULLS LAST, id DESC))::INTEGER AS recency,
    id,
    dt,
    delivery_cnt,
    (sum(delivery_cnt) OVER (PARTITION BY vsp))::DECIMAL(18, 2) AS delivery_all
FROM stored_deliveries
WHERE vsp IS NOT NULL
QUALIFY recency <= 3
