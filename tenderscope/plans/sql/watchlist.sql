-- Region and code of every verified niche.
WITH watched AS (SELECT DISTINCT region_code, ktru_code FROM target_niches WHERE status = 'verified')
SELECT * FROM watched
