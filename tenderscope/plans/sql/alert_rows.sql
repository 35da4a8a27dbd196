-- One text-friendly log row per alert.
WITH fresh AS (
    SELECT * FROM active_purchases
    WHERE status = 'new' AND first_seen_at > TIMESTAMPTZ '2026-02-28 23:25:00+00'
), cands AS (
    SELECT f.purchase_number, c.inn, c.ktru_code, c.contracts_count, c.total_volume, c.regions_count
    FROM fresh f JOIN (SELECT DISTINCT * FROM supplier_candidates) c ON list_contains(f.ktru_codes, c.ktru_code)
    QUALIFY row_number() OVER (PARTITION BY f.purchase_number ORDER BY c.contracts_count DESC, c.inn, c.ktru_code) = 1
), alerts AS (
    SELECT f.purchase_number, f.region_code, f.max_price, f.subject, f.collecting_end, f.customer_inn,
           b.inn AS supplier_inn, b.contracts_count,
           CAST(sign(b.total_volume) * ((2 * CAST(abs(b.total_volume) * 100 AS HUGEINT) + 100000) // 200000) AS BIGINT) AS total_volume_k,
           b.regions_count
    FROM fresh f LEFT JOIN cands b ON f.purchase_number = b.purchase_number
)
SELECT '2026-03-01T00:00:00.000Z' AS date, purchase_number, coalesce(subject, '') AS subject, max_price, region_code,
       coalesce(strftime(collecting_end AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%SZ'), '') AS collecting_end,
       coalesce(customer_inn, '') AS customer_inn, coalesce(supplier_inn, '') AS supplier_inn,
       contracts_count, total_volume_k, 'https://tenders.example/notice/' || purchase_number AS link
FROM alerts
