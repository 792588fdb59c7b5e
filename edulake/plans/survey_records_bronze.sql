-- One row per record of every accepted response, every fetch kept.
WITH {all_records}
SELECT request_id, table_code, url, fetched_at, record_no,
       r->>'NC' AS NC, r->>'NN' AS NN, r->>'MC' AS MC, r->>'MN' AS MN, r->>'V' AS V,
       r->>'D1C' AS D1C, r->>'D1N' AS D1N, r->>'D2C' AS D2C, r->>'D2N' AS D2N, r->>'D3C' AS D3C, r->>'D3N' AS D3N,
       r->>'D4C' AS D4C, r->>'D4N' AS D4N, r->>'D5C' AS D5C, r->>'D5N' AS D5N
FROM all_records
