-- Spending workbooks: region rows of sheet 0 (7 banner rows, 58 footer rows counted back
-- from the last filled row), year in A and seven shares of GDP in B:H.
WITH cells AS (
    SELECT * FROM sheet_cells WHERE starts_with(workbook, 'gastos/') AND sheet IN (0)
),
cell_rows AS (
    SELECT workbook, sheet, row_num, bool_or(value IS NOT NULL) AS has_value,
        max(CASE WHEN (sheet = 0 AND col_num = 1) THEN value END) AS "Ano",
        max(CASE WHEN (sheet = 0 AND col_num = 2) THEN value END) AS "Todos_niveis",
        max(CASE WHEN (sheet = 0 AND col_num = 3) THEN value END) AS "Ed.Basica",
        max(CASE WHEN (sheet = 0 AND col_num = 4) THEN value END) AS "Ed.Infantil",
        max(CASE WHEN (sheet = 0 AND col_num = 5) THEN value END) AS "E.F.Anos_Iniciais",
        max(CASE WHEN (sheet = 0 AND col_num = 6) THEN value END) AS "E.F.Anos_Finais",
        max(CASE WHEN (sheet = 0 AND col_num = 7) THEN value END) AS "Ensino_Medio",
        max(CASE WHEN (sheet = 0 AND col_num = 8) THEN value END) AS "Ed.Superior"
    FROM cells GROUP BY workbook, sheet, row_num
),
bounds AS (
    SELECT workbook, sheet, max(CASE WHEN has_value THEN row_num END) AS last_row FROM cell_rows GROUP BY workbook, sheet
),
skeleton AS (
    SELECT workbook, sheet, CAST(unnest(range(8, last_row - 58 + 1)) AS INTEGER) AS row_num FROM bounds
),
region AS (
    SELECT s.workbook, s.sheet, s.row_num, r."Ano", r."Todos_niveis", r."Ed.Basica", r."Ed.Infantil", r."E.F.Anos_Iniciais", r."E.F.Anos_Finais", r."Ensino_Medio", r."Ed.Superior"
    FROM skeleton s LEFT JOIN cell_rows r USING (workbook, sheet, row_num)
),
texts AS (
    SELECT "Todos_niveis" AS raw FROM region
    UNION ALL SELECT "Ed.Basica" AS raw FROM region
    UNION ALL SELECT "Ed.Infantil" AS raw FROM region
    UNION ALL SELECT "E.F.Anos_Iniciais" AS raw FROM region
    UNION ALL SELECT "E.F.Anos_Finais" AS raw FROM region
    UNION ALL SELECT "Ensino_Medio" AS raw FROM region
    UNION ALL SELECT "Ed.Superior" AS raw FROM region
)
SELECT DISTINCT raw, CAST(printf('%.1f', TRY_CAST(NULLIF(regexp_extract(raw, '^\s*([+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?)\s*$', 1), '') AS DOUBLE)) AS DOUBLE) AS value FROM texts WHERE raw IS NOT NULL
