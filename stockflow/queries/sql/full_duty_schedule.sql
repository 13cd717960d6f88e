-- Every office's hours, numbered within its region.
-- uses: schedule_caption
WITH lines AS (
    SELECT gosb, vsp, dt AS day, nullif(COLUMNS(* EXCLUDE (gosb, vsp, vip, dt)), '')
    FROM opening_hours
)
SELECT
    tb_code,
    row_number() OVER (
        PARTITION BY tb_code
        ORDER BY
            gosb, vsp, day, category_serv, subj_rf, city, address, worktime, dinner_time, fa_metro
    ) AS row_num,
    gosb, vsp, category_serv, subj_rf, city, address,
    strftime(day, '%d.%m.%Y') AS dt,
    worktime, dinner_time,
    if(tb_code = 'cap', fa_metro, NULL) AS fa_metro,
    (SELECT caption FROM schedule_caption) AS caption
FROM lines JOIN (SELECT tb, min(tb_code) AS tb_code FROM divisions GROUP BY tb) USING (tb)
