-- Index workbooks: region rows of the three sheets (10 banner rows, 3 footer rows counted
-- back from the last filled row), network name in B and 12 scores per sheet layout.
WITH cells AS (
    SELECT * FROM sheet_cells WHERE starts_with(workbook, 'indice/') AND sheet IN (0, 1, 2)
),
cell_rows AS (
    SELECT workbook, sheet, row_num, bool_or(value IS NOT NULL) AS has_value,
        max(CASE WHEN (sheet = 0 AND col_num = 2) OR (sheet = 1 AND col_num = 2) OR (sheet = 2 AND col_num = 2) THEN value END) AS "Rede",
        max(CASE WHEN (sheet = 0 AND col_num = 87) OR (sheet = 1 AND col_num = 79) OR (sheet = 2 AND col_num = 79) THEN value END) AS "IDEB_2013",
        max(CASE WHEN (sheet = 0 AND col_num = 88) OR (sheet = 1 AND col_num = 80) OR (sheet = 2 AND col_num = 80) THEN value END) AS "IDEB_2015",
        max(CASE WHEN (sheet = 0 AND col_num = 89) OR (sheet = 1 AND col_num = 81) OR (sheet = 2 AND col_num = 81) THEN value END) AS "IDEB_2017",
        max(CASE WHEN (sheet = 0 AND col_num = 90) OR (sheet = 1 AND col_num = 82) OR (sheet = 2 AND col_num = 82) THEN value END) AS "IDEB_2019",
        max(CASE WHEN (sheet = 0 AND col_num = 91) OR (sheet = 1 AND col_num = 83) OR (sheet = 2 AND col_num = 83) THEN value END) AS "Projecao_2007",
        max(CASE WHEN (sheet = 0 AND col_num = 92) OR (sheet = 1 AND col_num = 84) OR (sheet = 2 AND col_num = 84) THEN value END) AS "Projecao_2009",
        max(CASE WHEN (sheet = 0 AND col_num = 93) OR (sheet = 1 AND col_num = 85) OR (sheet = 2 AND col_num = 85) THEN value END) AS "Projecao_2011",
        max(CASE WHEN (sheet = 0 AND col_num = 94) OR (sheet = 1 AND col_num = 86) OR (sheet = 2 AND col_num = 86) THEN value END) AS "Projecao_2013",
        max(CASE WHEN (sheet = 0 AND col_num = 95) OR (sheet = 1 AND col_num = 87) OR (sheet = 2 AND col_num = 87) THEN value END) AS "Projecao_2015",
        max(CASE WHEN (sheet = 0 AND col_num = 96) OR (sheet = 1 AND col_num = 88) OR (sheet = 2 AND col_num = 88) THEN value END) AS "Projecao_2017",
        max(CASE WHEN (sheet = 0 AND col_num = 97) OR (sheet = 1 AND col_num = 89) OR (sheet = 2 AND col_num = 89) THEN value END) AS "Projecao_2019",
        max(CASE WHEN (sheet = 0 AND col_num = 98) OR (sheet = 1 AND col_num = 90) OR (sheet = 2 AND col_num = 90) THEN value END) AS "Projecao_2021"
    FROM cells GROUP BY workbook, sheet, row_num
),
bounds AS (
    SELECT workbook, sheet, max(CASE WHEN has_value THEN row_num END) AS last_row FROM cell_rows GROUP BY workbook, sheet
),
skeleton AS (
    SELECT workbook, sheet, CAST(unnest(range(11, last_row - 3 + 1)) AS INTEGER) AS row_num FROM bounds
),
region AS (
    SELECT s.workbook, s.sheet, s.row_num, r."Rede", r."IDEB_2013", r."IDEB_2015", r."IDEB_2017", r."IDEB_2019", r."Projecao_2007", r."Projecao_2009", r."Projecao_2011", r."Projecao_2013", r."Projecao_2015", r."Projecao_2017", r."Projecao_2019", r."Projecao_2021"
    FROM skeleton s LEFT JOIN cell_rows r USING (workbook, sheet, row_num)
),
scores AS (
    SELECT workbook, sheet, row_num, CASE sheet WHEN 0 THEN 'Fundamental_Anos_Iniciais' WHEN 1 THEN 'Fundamental_Anos_Finais' WHEN 2 THEN 'Ensino_Médio' END AS Nivel_Escolaridade, Rede, TRY_CAST(NULLIF(regexp_extract("IDEB_2019", '^\s*([+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?)\s*$', 1), '') AS DOUBLE) AS observado_2019, TRY_CAST(NULLIF(regexp_extract("Projecao_2019", '^\s*([+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?)\s*$', 1), '') AS DOUBLE) AS meta_2019 FROM region
)
SELECT workbook, sheet, row_num, Nivel_Escolaridade, Rede, observado_2019, meta_2019, observado_2019 - meta_2019 AS gap, observado_2019 >= meta_2019 AS met FROM scores
