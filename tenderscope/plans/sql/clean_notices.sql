-- Valid notices in normal form.
WITH cleaned AS (
    SELECT purchase_number, coalesce(nullif(TRY_CAST(regexp_extract(region, '^\s*([+-]?\d+)', 1) AS INTEGER), 0), 0) AS region_code, ktru, max_price,
           coalesce(object_info, '') AS subject, collecting_finished_at AS collecting_end,
           customers[1] AS customer_inn, request_codes, stage, published_at, polled_at
    FROM notices
    WHERE purchase_number IS NOT NULL AND purchase_number <> ''
      AND collecting_finished_at IS NOT NULL
      AND max_price BETWEEN 10000 AND 200000
)
SELECT * FROM cleaned
