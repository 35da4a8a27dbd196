-- Interpolated median contracts-per-supplier ratio per KTRU code over at least three regions.
WITH recent AS (
    SELECT * FROM contracts
    WHERE price BETWEEN 10000.00 AND 200000.00
      AND published_at >= TIMESTAMPTZ '2025-03-01 00:00:00+00'
      AND region_code IS NOT NULL
), by_code AS (
    SELECT reg_num, region_code, unnest(ktru) AS ktru_code, suppliers FROM recent
), market_rows AS (
    SELECT reg_num, region_code, ktru_code, unnest(suppliers) AS inn FROM by_code
    WHERE ktru_code IS NOT NULL
), competition AS (
    SELECT region_code, ktru_code,
           count(DISTINCT reg_num)::DOUBLE / count(DISTINCT inn) AS competition_ratio
    FROM market_rows WHERE inn IS NOT NULL
    GROUP BY region_code, ktru_code
    HAVING count(DISTINCT reg_num) >= 5
)
SELECT ktru_code, count(*) AS regions,
       quantile_cont(competition_ratio, 0.5) AS median_ratio
FROM competition
GROUP BY ktru_code
HAVING count(*) >= 3
