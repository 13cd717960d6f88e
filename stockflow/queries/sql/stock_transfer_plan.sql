-- Spare cards matched to missing cards one by one, within each division.
-- uses: days_of_cover
WITH
    branches AS (SELECT vsp, floor(stock)::BIGINT - sold_28 AS spare FROM days_of_cover),
    single_cards AS (
        SELECT
            vsp[:4] AS division,
            vsp,
            spare,
            row_number() OVER (PARTITION BY vsp[:4], spare > 0 ORDER BY abs(spare) DESC, vsp)
                AS turn
        FROM (SELECT *, unnest(range(abs(spare))) FROM branches)
    )
SELECT division, giver.vsp AS from_vsp, taker.vsp AS to_vsp, count(*) AS cards
FROM single_cards AS giver JOIN single_cards AS taker USING (division, turn)
WHERE giver.spare > 0 AND taker.spare < 0
GROUP BY ALL
