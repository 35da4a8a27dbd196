-- Slices and records collected per exact status text.
SELECT status, count(*) AS slices, CAST(sum(records_collected) AS BIGINT) AS records_collected
FROM (SELECT DISTINCT * FROM collection_tasks)
GROUP BY status
