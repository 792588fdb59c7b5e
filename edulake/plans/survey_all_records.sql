-- Every record of every accepted response (all fetches), with its 0-based position.
-- Shared head of the plain-SQL statements over survey records.
accepted_all AS (
    SELECT request_id, table_code, url, fetched_at, TRY_CAST(body AS JSON) AS j
    FROM survey_payloads
    WHERE http_status = 200 AND body IS NOT NULL
      AND json_valid(body) AND json_type(TRY_CAST(body AS JSON)) = 'ARRAY'
      AND coalesce(list_bool_and(list_transform(TRY_CAST(TRY_CAST(body AS JSON) AS JSON[]), lambda e: json_type(e) = 'OBJECT')), true)
),
all_records AS (
    SELECT request_id, table_code, url, fetched_at,
           unnest(CAST(j AS JSON[])) AS r,
           CAST(unnest(generate_series(0, CAST(json_array_length(j) AS BIGINT) - 1)) AS INTEGER) AS record_no
    FROM accepted_all
)
