-- API fetches per hour (aligned to the hour) and response status.
SELECT date_trunc('hour', fetched_at) AS window_start, http_status, count(*) AS requests
FROM survey_payloads
GROUP BY ALL
