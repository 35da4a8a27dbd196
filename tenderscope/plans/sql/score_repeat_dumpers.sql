-- How often suppliers with two or more deep price cuts win each product code.
WITH lookups AS (
    SELECT purchase_number, body
    FROM purchase_details
    WHERE status_code = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
    QUALIFY row_number() OVER (PARTITION BY purchase_number ORDER BY fetched_at DESC, body DESC) = 1
), fields AS (
    SELECT purchase_number, 1 AS place, json_type(body, '$.maxPrice') AS kind, json_extract_string(body, '$.maxPrice') AS value FROM lookups
    UNION ALL
    SELECT purchase_number, 2, json_type(body, '$.max_price'), json_extract_string(body, '$.max_price') FROM lookups
), chosen AS (
    SELECT purchase_number, kind, trim(value) AS value
    FROM fields
    WHERE kind <> 'NULL' AND value <> '' AND NOT (kind = 'BOOLEAN' AND value = 'false')
      AND NOT (kind IN ('DOUBLE', 'BIGINT', 'UBIGINT') AND TRY_CAST(value AS DOUBLE) = 0)
    QUALIFY row_number() OVER (PARTITION BY purchase_number ORDER BY place) = 1
), prices AS (
    SELECT purchase_number, CAST(value AS DOUBLE) AS max_price
    FROM chosen
    WHERE kind IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'VARCHAR')
      AND regexp_full_match(value, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
      AND CAST(value AS DOUBLE) > 0
), priced AS (
    SELECT reg_num, ktru, suppliers, coalesce(TRY_CAST(floor((max_price - price::DOUBLE) / max_price * 1000 + 0.5) / 10 AS DECIMAL(5, 1)) > 25, false) AS deep
    FROM contracts JOIN prices USING (purchase_number)
    WHERE price > 0
), wins AS (
    SELECT DISTINCT reg_num, ktru, unnest(suppliers) AS inn FROM priced WHERE deep
), dumpers AS (
    SELECT inn FROM wins WHERE inn IS NOT NULL GROUP BY inn HAVING count(DISTINCT reg_num) >= 2
), dumped AS (
    SELECT ktru_code, count(DISTINCT reg_num) AS dumped_contracts, count(DISTINCT inn) AS dumpers
    FROM (SELECT reg_num, inn, unnest(ktru) AS ktru_code FROM wins WHERE inn IN (FROM dumpers))
    GROUP BY ktru_code
), scores AS (
    SELECT ktru_code, contracts, coalesce(dumped_contracts, 0) AS dumped_contracts, coalesce(dumpers, 0) AS dumpers,
           coalesce(dumped_contracts, 0) * 100.0::DOUBLE / contracts AS risk_score
    FROM (
        SELECT ktru_code, count(DISTINCT reg_num) AS contracts
        FROM (SELECT reg_num, unnest(ktru) AS ktru_code FROM priced)
        WHERE ktru_code IS NOT NULL
        GROUP BY ktru_code
    ) LEFT JOIN dumped USING (ktru_code)
)
SELECT * FROM scores
