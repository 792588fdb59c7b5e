-- Distinct year texts of the census tables and survey records as 1 January dates.
WITH {all_records},
texts AS (
    SELECT NU_ANO_CENSO AS raw FROM teacher_census
    UNION SELECT NU_ANO_CENSO FROM student_records
    UNION SELECT NU_ANO_CENSO FROM faculty_records
    UNION SELECT r->>'D3N' FROM all_records
)
SELECT raw, make_date(TRY_CAST(NULLIF(regexp_extract(raw, '^\s*(\d{4})\s*$', 1), '') AS INTEGER), 1, 1) AS value FROM texts
