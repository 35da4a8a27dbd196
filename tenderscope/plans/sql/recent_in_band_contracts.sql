-- Contracts priced in the band and published within twelve months of as_of.
SELECT reg_num, region_code, price, published_at, ktru, suppliers
FROM contracts
WHERE price BETWEEN 10000.00 AND 200000.00
  AND published_at >= TIMESTAMPTZ '2025-03-01 00:00:00+00'
