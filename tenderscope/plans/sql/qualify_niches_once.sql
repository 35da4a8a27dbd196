-- One qualification pass from empty state: niches, captive flag, one dumping pass, suppliers, verification.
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
), niches AS (
    SELECT s.region_code, s.ktru_code, s.total_contracts, s.unique_suppliers, s.competition_ratio, s.median_ratio,
           w.inn AS winner_inn, w.pct AS winner_concentration,
           CASE WHEN w.wins * 100 > 70 * w.total THEN 'toxic' ELSE 'pending' END AS status
    FROM selected s
    LEFT JOIN winners w ON s.region_code = w.region_code AND s.ktru_code = w.ktru_code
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
), q_recent AS (
    SELECT * FROM contracts
    WHERE price BETWEEN 10000.00 AND 200000.00
      AND published_at >= TIMESTAMPTZ '2025-03-01 00:00:00+00'
      AND purchase_number IS NOT NULL AND region_code IS NOT NULL
), q_by_code AS (
    SELECT DISTINCT region_code, unnest(ktru) AS ktru_code, reg_num, purchase_number,
           price AS contract_price, published_at
    FROM q_recent
), q_sample AS (
    SELECT b.region_code, b.ktru_code, b.purchase_number, b.contract_price,
           CAST(row_number() OVER (PARTITION BY b.region_code, b.ktru_code ORDER BY b.published_at DESC, b.reg_num) AS INTEGER) AS rank
    FROM q_by_code b
    JOIN niches n ON b.region_code = n.region_code AND b.ktru_code = n.ktru_code AND n.status = 'pending'
    QUALIFY rank <= 3
), q_scored AS (
    SELECT s.region_code, s.ktru_code, s.rank, s.purchase_number, s.contract_price,
           coalesce(p.max_price, 0.0) AS max_price,
           TRY_CAST(CASE WHEN coalesce(p.max_price, 0.0) > 0 AND s.contract_price > 0
                         THEN floor((p.max_price - s.contract_price::DOUBLE) / p.max_price * 1000 + 0.5) / 10
                         ELSE 0.0 END AS DECIMAL(5, 1)) AS dumping_pct
    FROM q_sample s LEFT JOIN prices p ON s.purchase_number = p.purchase_number
), q_checks AS (
    SELECT purchase_number, region_code, ktru_code,
           round(max_price::DECIMAL(38, 10), 2)::DECIMAL(20, 2) AS max_price, dumping_pct
    FROM q_scored
    QUALIFY row_number() OVER (PARTITION BY purchase_number ORDER BY region_code, ktru_code, rank) = 1
), q_means AS (
    SELECT region_code, ktru_code,
           CAST(sign(sum(dumping_pct)) * ((2 * CAST(abs(sum(dumping_pct)) * 10 AS HUGEINT) + count(*)) // (2 * count(*))) / 10 AS DECIMAL(5, 1)) AS avg_dumping
    FROM q_checks
    WHERE max_price > 0 AND dumping_pct IS NOT NULL
    GROUP BY region_code, ktru_code
    HAVING count(*) >= 2
), q_screened AS (
    SELECT n.region_code, n.ktru_code,
           CASE WHEN n.status = 'pending' THEN m.avg_dumping END AS avg_dumping,
           CASE WHEN n.status = 'pending' AND m.avg_dumping > 25.0 THEN 'risky' ELSE n.status END AS status
    FROM niches n LEFT JOIN q_means m ON n.region_code = m.region_code AND n.ktru_code = m.ktru_code
), q_codes AS (
    SELECT DISTINCT ktru_code FROM q_screened WHERE status = 'pending' AND avg_dumping IS NOT NULL
), q_supplier_rows AS (
    SELECT reg_num, inn, ktru_code FROM (
        SELECT c.reg_num, c.ktru_code, unnest(c.suppliers) AS inn FROM (
            SELECT reg_num, suppliers, unnest(ktru) AS ktru_code FROM contracts
            WHERE price BETWEEN 10000.00 AND 200000.00
              AND published_at >= TIMESTAMPTZ '2025-12-01 00:00:00+00'
        ) c JOIN q_codes USING (ktru_code)
    ) WHERE inn IS NOT NULL
), q_candidates AS (
    SELECT inn, ktru_code FROM q_supplier_rows GROUP BY inn, ktru_code HAVING count(DISTINCT reg_num) >= 2
)
SELECT region_code, ktru_code, avg_dumping,
       CASE WHEN status = 'pending' AND avg_dumping IS NOT NULL
                 AND ktru_code IN (SELECT ktru_code FROM q_candidates) THEN 'verified'
            ELSE status END AS status
FROM q_screened
