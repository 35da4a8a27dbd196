-- Contracts of the supplier on the most contracts.
WITH top_inn AS (
    SELECT inn FROM (
        SELECT reg_num, unnest(list_distinct(suppliers)) AS inn FROM contracts
    ) WHERE inn IS NOT NULL
    GROUP BY inn ORDER BY count(*) DESC, inn LIMIT 1
)
SELECT reg_num, region_code, price, published_at, suppliers, ktru FROM contracts
WHERE list_contains(suppliers, (SELECT inn FROM top_inn))
