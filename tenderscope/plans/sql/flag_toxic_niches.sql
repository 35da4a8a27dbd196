-- Every stored niche with its top winner stored; captive niches (over 70% of wins) become toxic.
WITH recent AS (
    SELECT * FROM contracts
    WHERE price BETWEEN 10000.00 AND 200000.00
      AND published_at >= TIMESTAMPTZ '2025-03-01 00:00:00+00'
      AND region_code IS NOT NULL
), niches AS (
    SELECT DISTINCT * FROM target_niches
), by_code AS (
    SELECT region_code, unnest(ktru) AS ktru_code, suppliers FROM recent
), niche_rows AS (
    SELECT b.region_code, b.ktru_code, unnest(b.suppliers) AS inn
    FROM by_code b JOIN (SELECT DISTINCT region_code, ktru_code FROM niches) n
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
SELECT n.region_code, n.ktru_code,
       CASE WHEN w.inn IS NOT NULL THEN w.inn ELSE n.winner_inn END AS winner_inn,
       CASE WHEN w.inn IS NOT NULL THEN w.pct ELSE n.winner_concentration END AS winner_concentration,
       CASE WHEN w.inn IS NOT NULL AND w.wins * 100 > 70 * w.total THEN 'toxic' ELSE n.status END AS status
FROM niches n
LEFT JOIN winners w ON n.region_code = w.region_code AND n.ktru_code = w.ktru_code
