-- From empty state: selected niches with their top winner; captive ones are toxic.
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
), merged AS (
    SELECT * FROM selected
), by_niche AS (
    SELECT region_code, unnest(ktru) AS ktru_code, suppliers FROM recent
), niche_rows AS (
    SELECT b.region_code, b.ktru_code, unnest(b.suppliers) AS inn
    FROM by_niche b JOIN (SELECT DISTINCT region_code, ktru_code FROM merged) n
      ON b.region_code = n.region_code AND b.ktru_code = n.ktru_code
), wins AS (
    SELECT region_code, ktru_code, inn, count(*) AS wins,
           sum(count(*)) OVER (PARTITION BY region_code, ktru_code)::BIGINT AS total
    FROM niche_rows WHERE inn IS NOT NULL
    GROUP BY region_code, ktru_code, inn
), winners AS (
    SELECT region_code, ktru_code, inn, wins, total,
           CAST(((2000 * wins + total) // (2 * total)) / 10.0 AS DECIMAL(5, 1)) AS pct
    FROM wins
    QUALIFY row_number() OVER (PARTITION BY region_code, ktru_code ORDER BY wins DESC, inn) = 1
)
SELECT s.region_code, s.ktru_code, s.total_contracts, s.unique_suppliers, s.competition_ratio, s.median_ratio,
       w.inn AS winner_inn, w.pct AS winner_concentration,
       CASE WHEN w.wins * 100 > 70 * w.total THEN 'toxic' ELSE 'pending' END AS status
FROM selected s
LEFT JOIN winners w ON s.region_code = w.region_code AND s.ktru_code = w.ktru_code
