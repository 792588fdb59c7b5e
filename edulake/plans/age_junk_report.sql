-- Age texts that give no 32-bit integer, per dataset, file and column.
WITH vals AS (
    SELECT 'teachers' AS dataset, source_file, 'NU_IDADE_REFERENCIA' AS column_name, NU_IDADE_REFERENCIA AS raw FROM teacher_census
    UNION ALL SELECT 'teachers', source_file, 'NU_IDADE', NU_IDADE FROM teacher_census
    UNION ALL SELECT 'students', source_file, 'NU_IDADE', NU_IDADE FROM student_records
    UNION ALL SELECT 'faculty', source_file, 'NU_IDADE', NU_IDADE FROM faculty_records
)
SELECT dataset, source_file, column_name, raw, count(*) AS rows FROM vals WHERE raw IS NOT NULL AND TRY_CAST(nullif(regexp_extract(raw, '^\s*([+-]?\d+)(\.\d+)?\s*$', 1), '') AS INTEGER) IS NULL
GROUP BY ALL
