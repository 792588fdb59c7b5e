-- Records of the latest accepted response per url, for one statistical table.
-- Used as the common head of the household-survey reference queries; {table_code} is
-- replaced by the table code.
accepted AS (
    SELECT request_id, url, fetched_at, TRY_CAST(body AS JSON) AS j
    FROM survey_payloads
    WHERE table_code = {table_code} AND http_status = 200 AND body IS NOT NULL
      AND json_valid(body) AND json_type(TRY_CAST(body AS JSON)) = 'ARRAY'
      AND coalesce(list_bool_and(list_transform(TRY_CAST(TRY_CAST(body AS JSON) AS JSON[]), lambda e: json_type(e) = 'OBJECT')), true)
),
latest AS (
    SELECT * FROM accepted
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, request_id DESC) = 1
),
records AS (
    SELECT unnest(CAST(j AS JSON[])) AS r FROM latest
)
