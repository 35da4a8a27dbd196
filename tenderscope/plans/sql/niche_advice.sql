-- Rule-of-thumb flags per stored niche; NULL operands give false.
SELECT region_code, ktru_code,
       coalesce(unique_suppliers < 3, false) AS low_competition,
       coalesce(competition_ratio > 3, false) AS good_odds,
       coalesce(avg_dumping > 20, false) AS price_war,
       coalesce(avg_dumping > 25, false) AS aggressive_dumping,
       coalesce(winner_concentration > 70, false) AS captive
FROM (SELECT DISTINCT * FROM target_niches)
