-- KTRU monthly statistics with each contract's price counted once per code.
WITH dated AS (
    SELECT *, CAST(date_trunc('month', published_at AT TIME ZONE 'UTC') AS DATE) AS period_month
    FROM contracts
    WHERE region_code IS NOT NULL AND published_at IS NOT NULL
      AND len(list_filter(suppliers, lambda x: x IS NOT NULL)) > 0
), per_code AS (
    SELECT DISTINCT reg_num, region_code, period_month, customer, price, suppliers,
           unnest(ktru) AS classifier_code
    FROM dated
), valid AS (
    SELECT * FROM per_code WHERE classifier_code IS NOT NULL
), sup AS (
    SELECT region_code, classifier_code, period_month, count(DISTINCT inn) AS unique_suppliers
    FROM (SELECT region_code, classifier_code, period_month, unnest(suppliers) AS inn FROM valid)
    WHERE inn IS NOT NULL
    GROUP BY ALL
), m AS (
    SELECT region_code, classifier_code, period_month,
           count(DISTINCT reg_num) AS contracts_count,
           CAST(sum(price) AS DECIMAL(20, 2)) AS total_sum,
           CAST(sign(sum(price)) * ((2 * CAST(abs(sum(price)) * 100 AS HUGEINT) + count(price)) // (2 * count(price))) / 100 AS DECIMAL(20, 2)) AS avg_price,
           round(stddev_samp(price::DOUBLE)::DECIMAL(38, 10), 2)::DECIMAL(20, 2) AS stddev_price,
           count(DISTINCT customer) AS unique_customers
    FROM valid GROUP BY ALL
)
SELECT m.region_code, m.classifier_code, m.period_month, m.contracts_count, m.total_sum, m.avg_price,
       m.stddev_price, sup.unique_suppliers, m.unique_customers
FROM m JOIN sup USING (region_code, classifier_code, period_month)
