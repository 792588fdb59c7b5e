-- Records that differ between each accepted response and the accepted one before it, per url.
WITH {all_records},
pairs AS (
    SELECT url, request_id, lag(request_id) OVER (PARTITION BY url ORDER BY fetched_at, request_id) AS previous_request_id FROM accepted_all
),
last_records AS (
    SELECT request_id, r->>'D1C' AS D1C, r->>'D2C' AS D2C, r->>'D3C' AS D3C, r->>'D4C' AS D4C, r->>'D5C' AS D5C, r->>'V' AS V
    FROM all_records
    QUALIFY row_number() OVER (PARTITION BY request_id, r->>'D1C', r->>'D2C', r->>'D3C', r->>'D4C', r->>'D5C' ORDER BY record_no DESC) = 1
),
newer AS (SELECT p.url, p.request_id AS id, p.previous_request_id AS previous, r.* FROM pairs p JOIN last_records r ON r.request_id = p.request_id WHERE previous_request_id IS NOT NULL),
older AS (SELECT p.url, p.request_id AS id, p.previous_request_id AS previous, r.* FROM pairs p JOIN last_records r ON r.request_id = p.previous_request_id)
SELECT coalesce(n.url, o.url) AS url, coalesce(n.id, o.id) AS request_id, coalesce(n.previous, o.previous) AS previous_request_id,
       coalesce(n.D1C, o.D1C) AS D1C, coalesce(n.D2C, o.D2C) AS D2C, coalesce(n.D3C, o.D3C) AS D3C, coalesce(n.D4C, o.D4C) AS D4C, coalesce(n.D5C, o.D5C) AS D5C,
       CASE WHEN o.id IS NULL THEN 'added' WHEN n.id IS NULL THEN 'removed' ELSE 'changed' END AS change,
       o.V AS V_antes, n.V AS V_depois
FROM newer n FULL JOIN older o
  ON n.id = o.id AND n.D1C IS NOT DISTINCT FROM o.D1C AND n.D2C IS NOT DISTINCT FROM o.D2C AND n.D3C IS NOT DISTINCT FROM o.D3C
 AND n.D4C IS NOT DISTINCT FROM o.D4C AND n.D5C IS NOT DISTINCT FROM o.D5C
WHERE n.id IS NULL OR o.id IS NULL OR n.V IS DISTINCT FROM o.V
