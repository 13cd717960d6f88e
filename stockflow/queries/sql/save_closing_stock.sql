-- The balances table with closing stock as the snapshot of its day.
-- uses: closing_stock
FROM stored_balances ANTI JOIN closing_stock USING (dt)
UNION ALL
FROM closing_stock
