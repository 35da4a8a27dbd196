-- Wins, win rate and mean price cut of every supplier in every market.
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
), won AS (
    SELECT region_code, reg_num, published_at, ktru_code, inn, max_price IS NOT NULL AND coalesce(price > 0, false) AS known,
           CASE WHEN price > 0 THEN TRY_CAST(floor((max_price - price::DOUBLE) / max_price * 1000 + 0.5) / 10 AS DECIMAL(5, 1)) END AS cut
    FROM (
        SELECT DISTINCT region_code, reg_num, published_at, purchase_number, price, ktru_code, unnest(suppliers) AS inn
        FROM (SELECT *, unnest(ktru) AS ktru_code FROM contracts WHERE region_code IS NOT NULL)
    ) LEFT JOIN prices USING (purchase_number)
    WHERE ktru_code IS NOT NULL AND inn IS NOT NULL
), markets AS (
    SELECT region_code, ktru_code, count(DISTINCT reg_num) AS contracts FROM won GROUP BY ALL
)
SELECT region_code, ktru_code, inn, count(*) AS wins, count(*) * 100.0::DOUBLE / any_value(contracts) AS win_rate,
       max(published_at) AS last_win, count(*) FILTER (known) AS priced_wins, sum(cut)::DOUBLE / count(cut) AS avg_discount
FROM won JOIN markets USING (region_code, ktru_code)
GROUP BY region_code, ktru_code, inn
