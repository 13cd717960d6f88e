-- Each request with its branch's last ledger row before its day.
-- uses: stock_ledger
SELECT DISTINCT ON (id)
    id,
    request.vsp,
    dttm::DATE AS dt,
    request.balance AS reported,
    step.dt AS ledger_dt,
    step.balance AS calc_balance,
    (step.balance - request.balance)::DECIMAL(18, 2) AS gap
FROM stored_requests AS request
LEFT JOIN stock_ledger AS step ON step.vsp = request.vsp AND step.dt < dttm::DATE
ORDER BY step.dt DESC, phase DESC
