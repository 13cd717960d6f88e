-- Each branch's closing stock, and each reviewed request's branch, stock and flags.
-- uses: closing_stock, review_requests
SELECT 'branch' AS kind, vsp AS item, vsp, balance AS stock, NULL AS flags FROM closing_stock
UNION ALL
SELECT 'request', id, vsp, calc_balance, flags FROM review_requests
