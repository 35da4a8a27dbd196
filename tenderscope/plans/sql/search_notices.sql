-- Landed notices answering each request: stage 1, in band, requested region, requested code or no code.
WITH watched AS (SELECT DISTINCT region_code, ktru_code FROM target_niches WHERE status = 'verified'), codes AS (
    SELECT ktru_code, row_number() OVER (ORDER BY ktru_code) AS rn FROM (SELECT DISTINCT ktru_code FROM watched)
), all_regions AS (
    SELECT list_sort(list(DISTINCT region_code)) AS regions FROM watched
), requests AS (
    SELECT CAST((rn - 1) // 5 + 1 AS INTEGER) AS request_no, list_sort(list(ktru_code)) AS codes,
           (SELECT regions FROM all_regions) AS regions
    FROM codes GROUP BY (rn - 1) // 5
), open_notices AS (
    SELECT *, coalesce(nullif(TRY_CAST(regexp_extract(region, '^\s*([+-]?\d+)', 1) AS INTEGER), 0), 0) AS rc FROM notices
    WHERE stage = 1 AND max_price BETWEEN 10000 AND 200000
)
SELECT r.request_no, n.purchase_number, n.region, n.ktru, n.max_price, n.polled_at, r.codes AS request_codes
FROM open_notices n JOIN requests r
  ON list_contains(r.regions, n.rc) AND (len(n.ktru) = 0 OR len(list_intersect(n.ktru, r.codes)) > 0)
