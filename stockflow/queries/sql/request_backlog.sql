-- Open requests per region and kind, by age on 2020-03-20.
SELECT
    tb,
    order_type,
    count(*) AS requests,
    sum(order_count)::BIGINT AS cards,
    count(*) FILTER (DATE '2020-03-20' - dttm::DATE <= 14) AS up_to_14,
    count(*) FILTER (DATE '2020-03-20' - dttm::DATE BETWEEN 15 AND 60) AS up_to_60,
    count(*) FILTER (DATE '2020-03-20' - dttm::DATE > 60) AS over_60,
    count(*) - count(dttm) AS undated,
    min(dttm) AS oldest_dttm
FROM stored_requests
LEFT JOIN divisions ON format('{:0>4}', gosb) = vsp[:4]
WHERE status NOT IN ('Закрыто', 'Выполнено')
GROUP BY ALL
