-- Each branch's stock on the last day of every month.
-- uses: calendar_stock
SELECT vsp, dt, balance FROM calendar_stock WHERE dt = last_day(dt)
