-- Watched codes in sorted groups of five, each request with all watched regions.
WITH watched AS (SELECT DISTINCT region_code, ktru_code FROM target_niches WHERE status = 'verified'), codes AS (
    SELECT ktru_code, row_number() OVER (ORDER BY ktru_code) AS rn FROM (SELECT DISTINCT ktru_code FROM watched)
), all_regions AS (
    SELECT list_sort(list(DISTINCT region_code)) AS regions FROM watched
), requests AS (
    SELECT CAST((rn - 1) // 5 + 1 AS INTEGER) AS request_no, list_sort(list(ktru_code)) AS codes,
           (SELECT regions FROM all_regions) AS regions
    FROM codes GROUP BY (rn - 1) // 5
)
SELECT * FROM requests
