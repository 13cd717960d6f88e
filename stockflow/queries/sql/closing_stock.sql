-- Each branch's last balance, dated the ledger's end.
-- uses: horizon, stock_ledger
SELECT vsp, last(balance ORDER BY stock_ledger.dt, phase) AS balance, (FROM horizon) AS dt
FROM stock_ledger
GROUP BY vsp
