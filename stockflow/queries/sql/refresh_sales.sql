-- The sales table with its last 14 days reloaded.
-- uses: warehouse_sales
WITH
    reload AS (SELECT coalesce(max(dt) - 14, DATE '2015-01-01') FROM stored_sales),
    batch AS (FROM warehouse_sales WHERE dt >= (FROM reload))
FROM stored_sales WHERE dt IS NULL OR dt < (FROM reload) OR NOT EXISTS (FROM batch)
UNION ALL
FROM batch
