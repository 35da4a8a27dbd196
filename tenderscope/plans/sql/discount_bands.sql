-- Discount band and bid security multiplier of each stored check.
SELECT purchase_number, dumping_pct,
       CASE WHEN dumping_pct IS NULL THEN NULL
            WHEN dumping_pct < 5 THEN 'minimal'
            WHEN dumping_pct <= 15 THEN 'safe'
            WHEN dumping_pct <= 25 THEN 'aggressive'
            ELSE 'anti_dumping' END AS band,
       CASE WHEN dumping_pct IS NULL THEN NULL
            WHEN dumping_pct > 25 THEN 1.5 ELSE 1.0 END::DOUBLE AS security_factor
FROM dumping_checks
