-- Per stored niche: checks stored, usable samples, failed lookups and the mean of usable samples.
WITH per AS (
    SELECT region_code, ktru_code, count(*) AS checks,
           count(*) FILTER (WHERE max_price > 0 AND dumping_pct IS NOT NULL) AS usable,
           count(*) FILTER (WHERE max_price = 0) AS failed_lookups,
           CASE WHEN count(*) FILTER (WHERE max_price > 0 AND dumping_pct IS NOT NULL) >= 2 THEN
               CAST(sign(sum(dumping_pct) FILTER (WHERE max_price > 0 AND dumping_pct IS NOT NULL))
                    * ((2 * CAST(abs(sum(dumping_pct) FILTER (WHERE max_price > 0 AND dumping_pct IS NOT NULL)) * 10 AS HUGEINT)
                        + count(*) FILTER (WHERE max_price > 0 AND dumping_pct IS NOT NULL))
                       // (2 * count(*) FILTER (WHERE max_price > 0 AND dumping_pct IS NOT NULL))) / 10 AS DECIMAL(5, 1))
           END AS checked_mean
    FROM dumping_checks GROUP BY region_code, ktru_code
)
SELECT n.region_code, n.ktru_code, n.status, n.avg_dumping,
       coalesce(p.checks, 0) AS checks, coalesce(p.usable, 0) AS usable,
       coalesce(p.failed_lookups, 0) AS failed_lookups, p.checked_mean
FROM (SELECT DISTINCT * FROM target_niches) n
LEFT JOIN per p ON n.region_code = p.region_code AND n.ktru_code = p.ktru_code
