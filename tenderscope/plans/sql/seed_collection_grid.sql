-- The slice grid after seeding 99 regions x 14 months over the stored tasks.
WITH stored AS (SELECT DISTINCT * FROM collection_tasks),
grid AS (
    SELECT CAST(r AS INTEGER) AS region_code, CAST(m AS DATE) AS month_start
    FROM range(1, 100) AS regions(r),
         range(DATE '2025-01-01', DATE '2026-03-01', INTERVAL 1 MONTH) AS months(m)
)
SELECT region_code, month_start, month_end, current_skip, status, records_collected FROM stored
UNION ALL
SELECT g.region_code, g.month_start, CAST(last_day(g.month_start) AS DATE) AS month_end, 0 AS current_skip,
       'pending' AS status, CAST(0 AS BIGINT) AS records_collected
FROM grid g
WHERE NOT EXISTS (SELECT 1 FROM stored s WHERE s.region_code = g.region_code AND s.month_start = g.month_start)
