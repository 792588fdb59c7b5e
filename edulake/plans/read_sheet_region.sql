-- Sheet 0 of every index workbook as region rows of stored text.
WITH cells AS (
    SELECT * FROM sheet_cells WHERE starts_with(workbook, 'indice/') AND sheet IN (0)
),
cell_rows AS (
    SELECT workbook, sheet, row_num, bool_or(value IS NOT NULL) AS has_value,
        max(CASE WHEN (sheet = 0 AND col_num = 2) THEN value END) AS "Rede",
        max(CASE WHEN (sheet = 0 AND col_num = 87) THEN value END) AS "IDEB_2013",
        max(CASE WHEN (sheet = 0 AND col_num = 88) THEN value END) AS "IDEB_2015",
        max(CASE WHEN (sheet = 0 AND col_num = 89) THEN value END) AS "IDEB_2017",
        max(CASE WHEN (sheet = 0 AND col_num = 90) THEN value END) AS "IDEB_2019",
        max(CASE WHEN (sheet = 0 AND col_num = 91) THEN value END) AS "Projecao_2007",
        max(CASE WHEN (sheet = 0 AND col_num = 92) THEN value END) AS "Projecao_2009",
        max(CASE WHEN (sheet = 0 AND col_num = 93) THEN value END) AS "Projecao_2011",
        max(CASE WHEN (sheet = 0 AND col_num = 94) THEN value END) AS "Projecao_2013",
        max(CASE WHEN (sheet = 0 AND col_num = 95) THEN value END) AS "Projecao_2015",
        max(CASE WHEN (sheet = 0 AND col_num = 96) THEN value END) AS "Projecao_2017",
        max(CASE WHEN (sheet = 0 AND col_num = 97) THEN value END) AS "Projecao_2019",
        max(CASE WHEN (sheet = 0 AND col_num = 98) THEN value END) AS "Projecao_2021"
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
)
SELECT workbook, row_num, "Rede", "IDEB_2013", "IDEB_2015", "IDEB_2017", "IDEB_2019", "Projecao_2007", "Projecao_2009", "Projecao_2011", "Projecao_2013", "Projecao_2015", "Projecao_2017", "Projecao_2019", "Projecao_2021" FROM region
