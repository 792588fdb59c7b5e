-- Education spending (percent of GDP) beside observed and projected index of public schools, per level and year.
WITH cells AS (SELECT DISTINCT workbook, sheet, row_num, col_num, value FROM sheet_cells),
ends AS (SELECT workbook, sheet, max(row_num) AS last_row FROM cells WHERE value IS NOT NULL GROUP BY ALL),
levels(sheet, first_score, spending_col, Nivel_Escolaridade) AS (
    VALUES (0, 87, 5, 'Fundamental_Anos_Iniciais'), (1, 79, 6, 'Fundamental_Anos_Finais'), (2, 79, 7, 'Ensino_Médio')
),
public_rows AS (
    SELECT workbook, sheet, row_num FROM cells JOIN ends USING (workbook, sheet)
    WHERE starts_with(workbook, 'indice/') AND col_num = 2 AND value = 'Pública' AND row_num BETWEEN 11 AND last_row - 3
),
-- twelve scores side by side: observed 2013 to 2019, then projected 2007 to 2021, every second year
scores AS (
    SELECT Nivel_Escolaridade, col_num - first_score AS n, TRY_CAST(NULLIF(regexp_extract(value, '^\s*([+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?)\s*$', 1), '') AS DOUBLE) AS score
    FROM cells JOIN public_rows USING (workbook, sheet, row_num) JOIN levels USING (sheet) WHERE col_num BETWEEN first_score AND first_score + 11
),
spending_years AS (
    SELECT workbook, row_num, TRY_CAST(NULLIF(regexp_extract(value, '^\s*([+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?)\s*$', 1), '') AS DOUBLE) AS year FROM cells JOIN ends USING (workbook, sheet)
    WHERE starts_with(workbook, 'gastos/') AND sheet = 0 AND col_num = 1 AND row_num BETWEEN 8 AND last_row - 58
),
found AS (
    SELECT Nivel_Escolaridade, CAST(year AS INTEGER) AS ano, TRY_CAST(NULLIF(regexp_extract(value, '^\s*([+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?)\s*$', 1), '') AS DOUBLE) AS investimento, NULL AS observado, NULL AS meta
    FROM cells c JOIN spending_years USING (workbook, row_num) JOIN levels ON col_num = spending_col WHERE c.sheet = 0 AND year = floor(year)
    UNION ALL
    SELECT Nivel_Escolaridade, CASE WHEN n < 4 THEN 2013 + 2 * n ELSE 2007 + 2 * (n - 4) END, NULL, CASE WHEN n < 4 THEN score END, CASE WHEN n >= 4 THEN score END
    FROM scores
)
SELECT Nivel_Escolaridade, ano, avg(investimento) AS investimento, avg(observado) AS observado, avg(meta) AS meta
FROM found GROUP BY ALL HAVING coalesce(avg(investimento), avg(observado), avg(meta)) IS NOT NULL
