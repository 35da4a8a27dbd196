-- Codes of pending niches that already have a dumping value.
WITH codes AS (
    SELECT DISTINCT ktru_code FROM target_niches WHERE status = 'pending' AND avg_dumping IS NOT NULL
)
SELECT ktru_code FROM codes
