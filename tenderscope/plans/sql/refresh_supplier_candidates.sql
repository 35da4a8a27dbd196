-- The candidate table after a daily refresh: upsert of the supplier statistics.
WITH codes AS (
    SELECT DISTINCT ktru_code FROM target_niches WHERE status = 'pending' AND avg_dumping IS NOT NULL
), recent AS (
    SELECT * FROM contracts
    WHERE price BETWEEN 10000.00 AND 200000.00
      AND published_at >= TIMESTAMPTZ '2025-12-01 00:00:00+00'
), by_code AS (
    SELECT reg_num, price, region_code, unnest(ktru) AS ktru_code, suppliers FROM recent
), rows AS (
    SELECT b.reg_num, b.price, b.region_code, b.ktru_code, unnest(b.suppliers) AS inn
    FROM by_code b JOIN codes c ON b.ktru_code = c.ktru_code
), stats AS (
    SELECT inn, ktru_code, count(DISTINCT reg_num) AS contracts_count,
           CAST(sum(price) AS DECIMAL(20, 2)) AS total_volume,
           count(DISTINCT region_code) AS regions_count
    FROM rows WHERE inn IS NOT NULL
    GROUP BY inn, ktru_code
    HAVING count(DISTINCT reg_num) >= 2
), stored AS (
    SELECT DISTINCT * FROM supplier_candidates
)
SELECT coalesce(t.inn, s.inn) AS inn, coalesce(t.ktru_code, s.ktru_code) AS ktru_code,
       CASE WHEN s.inn IS NOT NULL THEN s.contracts_count ELSE t.contracts_count END AS contracts_count,
       CASE WHEN s.inn IS NOT NULL THEN s.total_volume ELSE t.total_volume END AS total_volume,
       CASE WHEN s.inn IS NOT NULL THEN s.regions_count ELSE t.regions_count END AS regions_count,
       CASE WHEN t.inn IS NOT NULL THEN t.okpd2_groups ELSE 0 END AS okpd2_groups,
       CASE WHEN t.inn IS NOT NULL THEN t.is_likely_producer ELSE true END AS is_likely_producer
FROM stored t FULL OUTER JOIN stats s ON t.inn = s.inn AND t.ktru_code = s.ktru_code
