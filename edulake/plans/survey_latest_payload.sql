-- Per url: fetches, accepted fetches, and the latest accepted fetch.
WITH flagged AS (
    SELECT *, http_status = 200 AND body IS NOT NULL AND json_valid(body) AND json_type(TRY_CAST(body AS JSON)) = 'ARRAY'
              AND coalesce(list_bool_and(list_transform(TRY_CAST(TRY_CAST(body AS JSON) AS JSON[]), lambda e: json_type(e) = 'OBJECT')), true) AS ok
    FROM survey_payloads
),
best AS (
    SELECT url, request_id, fetched_at FROM flagged WHERE ok
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, request_id DESC) = 1
)
SELECT f.url, max(f.table_code) AS table_code, count(*) AS fetches, count(*) FILTER (WHERE f.ok) AS accepted,
       max(b.request_id) AS request_id, max(b.fetched_at) AS fetched_at
FROM flagged f LEFT JOIN best b USING (url)
GROUP BY f.url
