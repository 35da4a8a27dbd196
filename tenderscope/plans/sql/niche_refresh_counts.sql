-- Niches a weekly refresh would insert (new keys) and update (stored keys).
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
           count(DISTINCT reg_num) AS total_contracts,
           count(DISTINCT inn) AS unique_suppliers,
           count(DISTINCT reg_num)::DOUBLE / count(DISTINCT inn) AS competition_ratio
    FROM market_rows WHERE inn IS NOT NULL
    GROUP BY region_code, ktru_code
    HAVING count(DISTINCT reg_num) >= 5
), medians AS (
    SELECT ktru_code, quantile_cont(competition_ratio, 0.5) AS median_ratio
    FROM competition GROUP BY ktru_code HAVING count(*) >= 3
), selected AS (
    SELECT c.region_code, c.ktru_code, c.total_contracts, c.unique_suppliers,
           round(c.competition_ratio::DECIMAL(38, 10), 2)::DECIMAL(10, 2) AS competition_ratio,
           round(m.median_ratio::DECIMAL(38, 10), 2)::DECIMAL(10, 2) AS median_ratio
    FROM competition c JOIN medians m USING (ktru_code)
    WHERE c.unique_suppliers <= 5
      AND c.competition_ratio > 1.5 * m.median_ratio + 1e-9
)
SELECT count(*) FILTER (WHERE t.region_code IS NULL) AS inserted,
       count(*) FILTER (WHERE t.region_code IS NOT NULL) AS updated
FROM selected s
LEFT JOIN (SELECT DISTINCT region_code, ktru_code FROM target_niches) t
  ON s.region_code = t.region_code AND s.ktru_code = t.ktru_code
