-- First sighting of each matched number not yet tracked, as a new tracked notice.
WITH watched AS (SELECT DISTINCT region_code, ktru_code FROM target_niches WHERE status = 'verified'), cleaned AS (
    SELECT purchase_number, coalesce(nullif(TRY_CAST(regexp_extract(region, '^\s*([+-]?\d+)', 1) AS INTEGER), 0), 0) AS region_code, ktru, max_price,
           coalesce(object_info, '') AS subject, collecting_finished_at AS collecting_end,
           customers[1] AS customer_inn, request_codes, stage, published_at, polled_at
    FROM notices
    WHERE purchase_number IS NOT NULL AND purchase_number <> ''
      AND collecting_finished_at IS NOT NULL
      AND max_price BETWEEN 10000 AND 200000
), matched AS (
    SELECT purchase_number, region_code,
           CASE WHEN len(ktru) > 0 THEN ktru ELSE request_codes END AS ktru_codes,
           max_price, subject, collecting_end, customer_inn, polled_at
    FROM cleaned c
    WHERE (len(ktru) > 0 AND EXISTS (SELECT 1 FROM watched w WHERE w.region_code = c.region_code AND list_contains(c.ktru, w.ktru_code)))
       OR (len(ktru) = 0 AND c.region_code IN (SELECT region_code FROM watched))
)
SELECT purchase_number, region_code, ktru_codes,
       round(max_price::DECIMAL(38, 10), 2)::DECIMAL(20, 2) AS max_price,
       subject, collecting_end, customer_inn, polled_at AS first_seen_at, 'new' AS status
FROM matched
WHERE purchase_number NOT IN (SELECT purchase_number FROM active_purchases)
QUALIFY row_number() OVER (PARTITION BY purchase_number ORDER BY polled_at, max_price, collecting_end, region_code, subject, customer_inn) = 1
