-- The 50 stored non-toxic niches with the highest competition ratio, in display form.
SELECT CAST(row_number() OVER (ORDER BY competition_ratio DESC NULLS LAST, region_code, ktru_code) AS INTEGER) AS rank,
       region_code, ktru_code, total_contracts, unique_suppliers, competition_ratio,
       coalesce(median_ratio, 0)::DECIMAL(10, 2) AS median_ratio,
       coalesce(winner_inn, '') AS winner_inn,
       coalesce(winner_concentration, 0)::DECIMAL(5, 1) AS winner_pct,
       status
FROM (SELECT DISTINCT * FROM target_niches) t
WHERE status IS DISTINCT FROM 'toxic'
ORDER BY rank
LIMIT 50
