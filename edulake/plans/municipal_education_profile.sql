-- Teachers and four survey values per municipality and year.
WITH accepted AS (
    SELECT table_code, url, TRY_CAST(body AS JSON) AS j
    FROM survey_payloads
    WHERE http_status = 200 AND territorial_level = '6' AND json_valid(body) AND json_type(TRY_CAST(body AS JSON)) = 'ARRAY'
      AND coalesce(list_bool_and(list_transform(TRY_CAST(TRY_CAST(body AS JSON) AS JSON[]), lambda e: json_type(e) = 'OBJECT')), true)
    QUALIFY row_number() OVER (PARTITION BY table_code, url ORDER BY fetched_at DESC, request_id DESC) = 1
),
records AS (SELECT table_code, unnest(CAST(j AS JSON[])) AS r FROM accepted),
typed AS (
    SELECT table_code, TRY_CAST(NULLIF(regexp_extract(r->>'D1C', '^\s*(\d+)\s*$', 1), '') AS BIGINT) AS CO_MUNICIPIO,
           make_date(TRY_CAST(NULLIF(regexp_extract(r->>'D3N', '^\s*(\d{4})\s*$', 1), '') AS INTEGER), 1, 1) AS Ano, r->>'D4N' AS D4N, r->>'D5N' AS D5N,
           CASE WHEN table_code IN (6407, 7140) THEN TRY_CAST(NULLIF(regexp_extract(r->>'V', '^\s*([+-]?\d+)(\.\d+)?\s*$', 1), '') AS INTEGER) * 1000.0
                ELSE TRY_CAST(NULLIF(regexp_extract(r->>'V', '^\s*([+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?)\s*$', 1), '') AS DOUBLE) END AS Valor
    FROM records WHERE table_code IN (6407, 7113, 7127, 7140)
),
surveys AS (
    SELECT CO_MUNICIPIO, Ano,
           CAST(max(Valor) FILTER (WHERE table_code = 6407 AND D5N = 'Total' AND D4N = 'Total') AS BIGINT) AS populacao,
           max(Valor) FILTER (WHERE table_code = 7113 AND D5N = '15 anos ou mais' AND D4N = 'Total') AS analfabetismo,
           max(Valor) FILTER (WHERE table_code = 7127 AND D5N = '25 anos ou mais' AND D4N = 'Total') AS anos_estudo,
           CAST(max(Valor) FILTER (WHERE table_code = 7140 AND D4N = 'Total' AND D5N = 'Frequenta escola ou creche') AS BIGINT) AS criancas_na_escola
    FROM typed WHERE Valor IS NOT NULL AND CO_MUNICIPIO IS NOT NULL AND Ano IS NOT NULL GROUP BY ALL
),
teachers AS (
    SELECT CO_MUNICIPIO, make_date(TRY_CAST(NULLIF(regexp_extract(NU_ANO_CENSO, '^\s*(\d{4})\s*$', 1), '') AS INTEGER), 1, 1) AS Ano, count(DISTINCT ID_DOCENTE) AS docentes
    FROM teacher_census GROUP BY ALL HAVING Ano IS NOT NULL
)
SELECT CO_MUNICIPIO, Ano, coalesce(docentes, 0) AS docentes, populacao, 1000 * coalesce(docentes, 0) / nullif(populacao, 0) AS docentes_por_mil,
       analfabetismo, anos_estudo, criancas_na_escola
FROM teachers FULL JOIN surveys USING (CO_MUNICIPIO, Ano)
