-- Open notices against the latest monthly price statistics of their market.
WITH asked AS (
    SELECT DISTINCT purchase_number, unnest(ktru) AS ktru_code, max_price,
           coalesce(TRY_CAST(regexp_extract(region, '^\s*([+-]?\d+)', 1) AS INTEGER), 0) AS region_code
    FROM notices
    WHERE purchase_number <> '' AND collecting_finished_at IS NOT NULL AND stage = 1
      AND max_price BETWEEN 10000 AND 200000
), usual AS (
    SELECT * FROM contract_stats
    WHERE classifier_type = 'ktru' AND avg_price IS NOT NULL AND stddev_price > 0
    QUALIFY row_number() OVER (PARTITION BY region_code, classifier_code ORDER BY period_month DESC) = 1
)
SELECT a.purchase_number, a.region_code, a.ktru_code, a.max_price, u.period_month, u.avg_price, u.stddev_price,
       (a.max_price - u.avg_price::DOUBLE) / u.stddev_price::DOUBLE AS deviation
FROM asked a JOIN usual u ON u.region_code = a.region_code AND u.classifier_code = a.ktru_code
