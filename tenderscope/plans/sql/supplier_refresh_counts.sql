-- Candidates a daily refresh would insert and update.
WITH codes AS (
    SELECT DISTINCT ktru_code FROM target_niches WHERE status = 'pending' AND avg_dumping IS NOT NULL
), recent AS (
    SELECT * FROM contracts
    WHERE price BETWEEN 10000.00 AND 200000.00
      AND published_at >= TIMESTAMPTZ '2025-12-01 00:00:00+00'
), by_code AS (
    SELECT reg_num, price, region_code, unnest(ktru) AS ktru_code, suppliers FROM recent
), rows AS (
    SELECT b.reg_num, b.price, b.region_code, b.ktru_code, unnest(b.suppliers) AS inn
    FROM by_code b JOIN codes c ON b.ktru_code = c.ktru_code
), stats AS (
    SELECT inn, ktru_code, count(DISTINCT reg_num) AS contracts_count,
           CAST(sum(price) AS DECIMAL(20, 2)) AS total_volume,
           count(DISTINCT region_code) AS regions_count
    FROM rows WHERE inn IS NOT NULL
    GROUP BY inn, ktru_code
    HAVING count(DISTINCT reg_num) >= 2
)
SELECT count(*) FILTER (WHERE c.inn IS NULL) AS inserted,
       count(*) FILTER (WHERE c.inn IS NOT NULL) AS updated
FROM stats s
LEFT JOIN (SELECT DISTINCT inn, ktru_code FROM supplier_candidates) c ON s.inn = c.inn AND s.ktru_code = c.ktru_code
