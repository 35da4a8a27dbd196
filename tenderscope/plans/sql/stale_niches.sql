-- Stored niches the current selection no longer picks, with today's competition if any.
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
    SELECT c.region_code, c.ktru_code
    FROM competition c JOIN medians m USING (ktru_code)
    WHERE c.unique_suppliers <= 5 AND c.competition_ratio > 1.5 * m.median_ratio + 1e-9
)
SELECT n.region_code, n.ktru_code, n.status, n.total_contracts, n.unique_suppliers, n.competition_ratio,
       c.total_contracts AS current_contracts, c.unique_suppliers AS current_suppliers
FROM (SELECT DISTINCT * FROM target_niches) n
LEFT JOIN competition c ON n.region_code = c.region_code AND n.ktru_code = c.ktru_code
WHERE NOT EXISTS (SELECT 1 FROM selected s WHERE s.region_code = n.region_code AND s.ktru_code = n.ktru_code)
