-- Mean stored cut per niche over usable checks, at least two samples.
WITH means AS (
    SELECT region_code, ktru_code, count(*) AS samples,
           CAST(sign(sum(dumping_pct)) * ((2 * CAST(abs(sum(dumping_pct)) * 10 AS HUGEINT) + count(*)) // (2 * count(*))) / 10 AS DECIMAL(5, 1)) AS avg_dumping
    FROM dumping_checks
    WHERE max_price > 0 AND dumping_pct IS NOT NULL
    GROUP BY region_code, ktru_code
    HAVING count(*) >= 2
)
SELECT * FROM means
