-- The three newest unchecked recent in-band contracts of each pending niche without a dumping value.
WITH recent AS (
    SELECT * FROM contracts
    WHERE price BETWEEN 10000.00 AND 200000.00
      AND published_at >= TIMESTAMPTZ '2025-03-01 00:00:00+00'
      AND purchase_number IS NOT NULL AND region_code IS NOT NULL
), open_niches AS (
    SELECT DISTINCT region_code, ktru_code FROM target_niches
    WHERE status = 'pending' AND avg_dumping IS NULL
), by_code AS (
    SELECT DISTINCT region_code, unnest(ktru) AS ktru_code, reg_num, purchase_number,
           price AS contract_price, published_at
    FROM recent
), candidates AS (
    SELECT b.* FROM by_code b
    JOIN open_niches n ON b.region_code = n.region_code AND b.ktru_code = n.ktru_code
    WHERE b.purchase_number NOT IN (SELECT purchase_number FROM dumping_checks WHERE purchase_number IS NOT NULL)
), sample AS (
    SELECT region_code, ktru_code, reg_num, purchase_number, contract_price, published_at,
           CAST(row_number() OVER (PARTITION BY region_code, ktru_code ORDER BY published_at DESC, reg_num) AS INTEGER) AS rank
    FROM candidates
    QUALIFY rank <= 3
)
SELECT * FROM sample
