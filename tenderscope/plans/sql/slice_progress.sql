-- Each slice's cursor after the fetched pages: next skip, done status, records fetched, truncation.
WITH sizes AS (
    SELECT region_code, month_start, skip,
           CASE WHEN json_valid(body) AND json_type(body) = 'ARRAY' THEN json_array_length(body) ELSE 0 END AS records
    FROM contract_pages WHERE status_code = 200
), per_slice AS (
    SELECT region_code, month_start,
           max(CASE WHEN records = 100 THEN skip + 100 END) AS next_skip,
           bool_or(records <> 100) AS short_page,
           sum(records) AS fetched
    FROM sizes GROUP BY region_code, month_start
), progressed AS (
    SELECT t.region_code, t.month_start,
           CAST(CASE WHEN p.fetched IS NULL THEN t.current_skip
                     ELSE greatest(t.current_skip, coalesce(p.next_skip, t.current_skip)) END AS INTEGER) AS current_skip,
           CASE WHEN p.fetched IS NULL THEN t.status
                WHEN t.status = 'done' OR p.short_page THEN 'done' ELSE 'pending' END AS status,
           CAST(t.records_collected + coalesce(p.fetched, 0) AS BIGINT) AS records_collected
    FROM (SELECT DISTINCT * FROM collection_tasks) t
    LEFT JOIN per_slice p ON t.region_code = p.region_code AND t.month_start = p.month_start
)
SELECT *, coalesce(status = 'pending' AND current_skip >= 1000, false) AS truncated FROM progressed
