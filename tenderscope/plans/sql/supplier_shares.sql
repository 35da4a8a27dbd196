-- Wins of each supplier in every stored niche over recent in-band contracts.
WITH recent AS (
    SELECT * FROM contracts
    WHERE price BETWEEN 10000.00 AND 200000.00
      AND published_at >= TIMESTAMPTZ '2025-03-01 00:00:00+00'
      AND region_code IS NOT NULL
), niche_keys AS (
    SELECT DISTINCT region_code, ktru_code FROM target_niches
), by_code AS (
    SELECT region_code, unnest(ktru) AS ktru_code, suppliers FROM recent
), niche_rows AS (
    SELECT b.region_code, b.ktru_code, unnest(b.suppliers) AS inn
    FROM by_code b JOIN niche_keys n ON b.region_code = n.region_code AND b.ktru_code = n.ktru_code
), wins AS (
    SELECT region_code, ktru_code, inn, count(*) AS wins
    FROM niche_rows WHERE inn IS NOT NULL
    GROUP BY region_code, ktru_code, inn
)
SELECT region_code, ktru_code, inn, wins,
       sum(wins) OVER (PARTITION BY region_code, ktru_code)::BIGINT AS total,
       wins::DOUBLE * 100 / sum(wins) OVER (PARTITION BY region_code, ktru_code) AS share
FROM wins
