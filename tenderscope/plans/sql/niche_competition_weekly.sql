-- Contracts and distinct suppliers per market over the year before each of 26 weekly run times.
WITH runs AS (
    SELECT TIMESTAMPTZ '2026-03-01 00:00:00+00' - to_days(CAST(7 * back AS INTEGER)) AS as_of
    FROM range(26) weeks(back)
), wins AS (
    SELECT reg_num, region_code, published_at, ktru_code, unnest(suppliers) AS inn
    FROM (
        SELECT reg_num, region_code, published_at, suppliers, unnest(ktru) AS ktru_code
        FROM contracts
        WHERE price BETWEEN 10000 AND 200000 AND region_code IS NOT NULL
    )
)
SELECT as_of, region_code, ktru_code,
       count(DISTINCT reg_num) AS total_contracts,
       count(DISTINCT inn) AS unique_suppliers,
       count(DISTINCT reg_num)::DOUBLE / count(DISTINCT inn) AS competition_ratio
FROM wins
JOIN runs ON published_at <= as_of AND published_at >= as_of - INTERVAL 12 MONTH
WHERE ktru_code IS NOT NULL AND inn IS NOT NULL
GROUP BY ALL
HAVING count(DISTINCT reg_num) >= 5
