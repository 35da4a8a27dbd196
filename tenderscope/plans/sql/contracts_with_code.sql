-- Contracts under the most common KTRU code.
WITH top_code AS (
    SELECT code FROM (
        SELECT reg_num, unnest(list_distinct(ktru)) AS code FROM contracts
    ) WHERE code IS NOT NULL
    GROUP BY code ORDER BY count(*) DESC, code LIMIT 1
)
SELECT reg_num, region_code, price, published_at, ktru FROM contracts
WHERE list_contains(ktru, (SELECT code FROM top_code))
