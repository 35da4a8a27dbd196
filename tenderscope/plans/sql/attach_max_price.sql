-- Sampled contracts with the tender's max price; 0 for a failed lookup.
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
), prices AS (
    SELECT purchase_number, found,
           CASE WHEN NOT found THEN 0.0
                WHEN (t1 IS NOT NULL AND t1 <> 'NULL'
                      AND NOT (t1 = 'VARCHAR' AND s1 = '')
                      AND NOT (t1 IN ('DOUBLE', 'UBIGINT', 'BIGINT') AND CAST(s1 AS DOUBLE) = 0)
                      AND NOT (t1 = 'BOOLEAN' AND s1 = 'false'))
                     THEN coalesce(CASE WHEN t1 IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN CAST(s1 AS DOUBLE)
                                        WHEN t1 = 'VARCHAR' AND regexp_full_match(trim(s1), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                                             THEN CAST(trim(s1) AS DOUBLE) END, 0.0)
                WHEN (t2 IS NOT NULL AND t2 <> 'NULL'
                      AND NOT (t2 = 'VARCHAR' AND s2 = '')
                      AND NOT (t2 IN ('DOUBLE', 'UBIGINT', 'BIGINT') AND CAST(s2 AS DOUBLE) = 0)
                      AND NOT (t2 = 'BOOLEAN' AND s2 = 'false'))
                     THEN coalesce(CASE WHEN t2 IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN CAST(s2 AS DOUBLE)
                                        WHEN t2 = 'VARCHAR' AND regexp_full_match(trim(s2), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                                             THEN CAST(trim(s2) AS DOUBLE) END, 0.0)
                ELSE 0.0 END AS max_price
    FROM (
        SELECT purchase_number, found,
               json_type(body, '$.maxPrice') AS t1, json_extract_string(body, '$.maxPrice') AS s1,
               json_type(body, '$.max_price') AS t2, json_extract_string(body, '$.max_price') AS s2
        FROM (
            SELECT purchase_number,
                   bool_or(usable) AS found,
                   max(CASE WHEN usable THEN body END) FILTER (WHERE usable AND rn = 1) AS body
            FROM (
                SELECT purchase_number, body, usable,
                       row_number() OVER (PARTITION BY purchase_number
                                          ORDER BY usable DESC, fetched_at DESC, body DESC) AS rn
                FROM (
                    SELECT purchase_number, body, fetched_at,
                           coalesce(status_code = 200 AND json_valid(body) AND json_type(body) = 'OBJECT', false) AS usable
                    FROM purchase_details
                )
            )
            GROUP BY purchase_number
        )
    )
), priced AS (
    SELECT s.region_code, s.ktru_code, s.rank, s.purchase_number, s.contract_price,
           coalesce(p.max_price, 0.0) AS max_price
    FROM sample s LEFT JOIN prices p ON s.purchase_number = p.purchase_number
)
SELECT * FROM priced
