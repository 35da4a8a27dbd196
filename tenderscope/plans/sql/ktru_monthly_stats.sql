-- Monthly statistics per region and KTRU code over rows fanned out per code and supplier.
WITH dated AS (
    SELECT *, CAST(date_trunc('month', published_at AT TIME ZONE 'UTC') AS DATE) AS period_month
    FROM contracts WHERE region_code IS NOT NULL AND published_at IS NOT NULL
), by_code AS (
    SELECT reg_num, region_code, period_month, customer, price, unnest(ktru) AS classifier_code, suppliers
    FROM dated
), fan_out AS (
    SELECT reg_num, region_code, period_month, customer, price, classifier_code, unnest(suppliers) AS inn
    FROM by_code WHERE classifier_code IS NOT NULL
), valid AS (
    SELECT * FROM fan_out WHERE inn IS NOT NULL
)
SELECT region_code, 'ktru' AS classifier_type, classifier_code, period_month,
       count(DISTINCT reg_num) AS contracts_count,
       CAST(sum(price) AS DECIMAL(20, 2)) AS total_sum,
       CAST(sign(sum(price)) * ((2 * CAST(abs(sum(price)) * 100 AS HUGEINT) + count(price)) // (2 * count(price))) / 100 AS DECIMAL(20, 2)) AS avg_price,
       round(stddev_samp(price::DOUBLE)::DECIMAL(38, 10), 2)::DECIMAL(20, 2) AS stddev_price,
       count(DISTINCT inn) AS unique_suppliers,
       count(DISTINCT customer) AS unique_customers
FROM valid
GROUP BY region_code, classifier_code, period_month
