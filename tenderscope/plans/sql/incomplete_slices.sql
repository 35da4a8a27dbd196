-- The ten pending slices to collect next, least advanced first.
SELECT CAST(row_number() OVER (ORDER BY current_skip, region_code, month_start) AS INTEGER) AS rank,
       region_code, month_start, current_skip, records_collected
FROM (SELECT DISTINCT * FROM collection_tasks)
WHERE status = 'pending'
ORDER BY rank
LIMIT 10
