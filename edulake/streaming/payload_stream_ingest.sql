-- Once every fetch has arrived: the records of each url's latest accepted response.
WITH accepted AS (
    SELECT request_id, url, fetched_at, TRY_CAST(body AS JSON) AS j
    FROM survey_payloads
    WHERE http_status = 200 AND body IS NOT NULL
      AND json_valid(body) AND json_type(TRY_CAST(body AS JSON)) = 'ARRAY'
      AND coalesce(list_bool_and(list_transform(TRY_CAST(TRY_CAST(body AS JSON) AS JSON[]), lambda e: json_type(e) = 'OBJECT')), true)
),
latest AS (
    SELECT * FROM accepted
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, request_id DESC) = 1
),
records AS (
    SELECT url, request_id, fetched_at,
           unnest(CAST(j AS JSON[])) AS r,
           CAST(unnest(generate_series(0, CAST(json_array_length(j) AS BIGINT) - 1)) AS INTEGER) AS record_no
    FROM latest
)
SELECT url, request_id, fetched_at, record_no, r->>'V' AS V, r->>'D1C' AS D1C, r->>'D3N' AS D3N, r->>'D4N' AS D4N, r->>'D5N' AS D5N
FROM records
