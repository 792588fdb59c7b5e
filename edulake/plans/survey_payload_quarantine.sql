-- Responses that cannot be used, with the reason.
WITH flagged AS (
    SELECT request_id, url, http_status,
           CASE WHEN http_status <> 200 THEN 'status'
                WHEN body IS NULL OR regexp_matches(body, '^\s*$') THEN 'empty'
                WHEN NOT (json_valid(body) AND json_type(TRY_CAST(body AS JSON)) = 'ARRAY'
                          AND coalesce(list_bool_and(list_transform(TRY_CAST(TRY_CAST(body AS JSON) AS JSON[]), lambda e: json_type(e) = 'OBJECT')), true))
                     THEN 'unparsable' END AS reason
    FROM survey_payloads
)
SELECT * FROM flagged WHERE reason IS NOT NULL
