-- Survey records whose value reads as a dot-decimal number.
WITH {all_records},
typed AS (
    SELECT request_id, record_no,
           TRY_CAST(NULLIF(regexp_extract(r->>'V', '^\s*([+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?)\s*$', 1), '') AS DOUBLE) AS Valor
    FROM all_records
)
SELECT * FROM typed WHERE Valor IS NOT NULL
