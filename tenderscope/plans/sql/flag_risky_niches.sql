-- Pending niches with a mean cut; above 25 percent they become risky.
WITH means AS (
    SELECT region_code, ktru_code, count(*) AS samples,
           CAST(sign(sum(dumping_pct)) * ((2 * CAST(abs(sum(dumping_pct)) * 10 AS HUGEINT) + count(*)) // (2 * count(*))) / 10 AS DECIMAL(5, 1)) AS avg_dumping
    FROM dumping_checks
    WHERE max_price > 0 AND dumping_pct IS NOT NULL
    GROUP BY region_code, ktru_code
    HAVING count(*) >= 2
)
SELECT n.region_code, n.ktru_code, m.avg_dumping,
       CASE WHEN m.avg_dumping > 25.0 THEN 'risky' ELSE 'pending' END AS status
FROM (SELECT DISTINCT * FROM target_niches) n
JOIN means m ON n.region_code = m.region_code AND n.ktru_code = m.ktru_code
WHERE n.status = 'pending'
