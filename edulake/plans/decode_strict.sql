-- Distinct attendance answers (early-childhood table) and their strict label.
WITH {all_records}
SELECT raw, CASE raw WHEN 'Frequenta escola ou creche' THEN 'Sim' WHEN 'Não frequenta escola ou creche' THEN 'Não'
                     WHEN 'Total' THEN 'Total' END AS label
FROM (SELECT DISTINCT r->>'D5N' AS raw FROM all_records WHERE table_code = 7140)
