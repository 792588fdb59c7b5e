-- Exactly repeated records per census file.
SELECT 'teachers' AS dataset, source_file, CAST(sum(n) AS BIGINT) AS rows, count(*) AS distinct_rows, CAST(sum(n) AS BIGINT) - count(*) AS repeated
FROM (SELECT *, count(*) AS n FROM teacher_census GROUP BY ALL) GROUP BY source_file
UNION ALL
SELECT 'students' AS dataset, source_file, CAST(sum(n) AS BIGINT) AS rows, count(*) AS distinct_rows, CAST(sum(n) AS BIGINT) - count(*) AS repeated
FROM (SELECT *, count(*) AS n FROM student_records GROUP BY ALL) GROUP BY source_file
UNION ALL
SELECT 'faculty' AS dataset, source_file, CAST(sum(n) AS BIGINT) AS rows, count(*) AS distinct_rows, CAST(sum(n) AS BIGINT) - count(*) AS repeated
FROM (SELECT *, count(*) AS n FROM faculty_records GROUP BY ALL) GROUP BY source_file
