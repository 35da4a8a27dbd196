-- Contracts under both the most common code and the code most often listed beside it.
WITH top_code AS (
    SELECT code FROM (
        SELECT reg_num, unnest(list_distinct(ktru)) AS code FROM contracts
    ) WHERE code IS NOT NULL
    GROUP BY code ORDER BY count(*) DESC, code LIMIT 1
), second_code AS (
    SELECT code FROM (
        SELECT reg_num, unnest(list_distinct(ktru)) AS code FROM contracts
        WHERE list_contains(ktru, (SELECT code FROM top_code))
    ) WHERE code IS NOT NULL AND code <> (SELECT code FROM top_code)
    GROUP BY code ORDER BY count(*) DESC, code LIMIT 1
)
SELECT reg_num, ktru FROM contracts
WHERE list_contains(ktru, (SELECT code FROM top_code))
  AND ((SELECT count(*) FROM second_code) = 0 OR list_contains(ktru, (SELECT code FROM second_code)))
