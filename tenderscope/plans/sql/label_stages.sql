-- Readable stage label of every contract.
SELECT reg_num, stage,
       CASE stage WHEN 'E' THEN 'in progress' WHEN 'EC' THEN 'completed'
                  WHEN 'ET' THEN 'terminated' WHEN 'IN' THEN 'invalid' END AS stage_label
FROM contracts
