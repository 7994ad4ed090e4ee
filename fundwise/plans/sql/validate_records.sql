WITH p AS (
  SELECT page_id, any_value(body) AS body FROM pa_pages GROUP BY page_id
), r AS (
  SELECT page_id, CAST(json_extract(body, '$.PublicAssistanceFundedProjectsDetails') AS JSON[]) AS recs FROM p
), e AS (
  SELECT page_id, generate_subscripts(recs, 1) - 1 AS pos, unnest(recs) AS rec FROM r
), breaches AS (
SELECT page_id, pos, 'null_key' AS rule, 'disaster_number' AS column_name FROM e WHERE (CASE WHEN rec ->> 'disasterNumber' IN ('NaT', 'nan', 'None', '') THEN NULL ELSE rec ->> 'disasterNumber' END) IS NULL
UNION ALL
SELECT page_id, pos, 'null_key', 'pw_number' FROM e WHERE (CASE WHEN rec ->> 'pwNumber' IN ('NaT', 'nan', 'None', '') THEN NULL ELSE rec ->> 'pwNumber' END) IS NULL
UNION ALL
SELECT page_id, pos, 'too_long', 'hash_value' FROM e WHERE length((CASE WHEN rec ->> 'hash' IN ('NaT', 'nan', 'None', '') THEN NULL ELSE rec ->> 'hash' END)) > 64
UNION ALL
SELECT page_id, pos, 'bad_integer', 'disaster_number' FROM e WHERE (CASE WHEN rec ->> 'disasterNumber' IN ('NaT', 'nan', 'None', '') THEN NULL ELSE rec ->> 'disasterNumber' END) IS NOT NULL AND TRY_CAST((CASE WHEN rec ->> 'disasterNumber' IN ('NaT', 'nan', 'None', '') THEN NULL ELSE rec ->> 'disasterNumber' END) AS INT) IS NULL
UNION ALL
SELECT page_id, pos, 'out_of_range' AS rule, 'project_amount' AS column_name FROM e
WHERE (regexp_full_match(rec ->> 'projectAmount', '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*') AND TRY_CAST(trim(rec ->> 'projectAmount') AS DECIMAL(18,2)) IS NULL)
   OR regexp_full_match(rec ->> 'projectAmount', '\s*[+-]?([iI][nN][fF]|[iI][nN][fF][iI][nN][iI][tT][yY])\s*')
UNION ALL
SELECT page_id, pos, 'out_of_range' AS rule, 'federal_share_obligated' AS column_name FROM e
WHERE (regexp_full_match(rec ->> 'federalShareObligated', '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*') AND TRY_CAST(trim(rec ->> 'federalShareObligated') AS DECIMAL(18,2)) IS NULL)
   OR regexp_full_match(rec ->> 'federalShareObligated', '\s*[+-]?([iI][nN][fF]|[iI][nN][fF][iI][nN][iI][tT][yY])\s*')
UNION ALL
SELECT page_id, pos, 'out_of_range' AS rule, 'total_obligated' AS column_name FROM e
WHERE (regexp_full_match(rec ->> 'totalObligated', '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*') AND TRY_CAST(trim(rec ->> 'totalObligated') AS DECIMAL(18,2)) IS NULL)
   OR regexp_full_match(rec ->> 'totalObligated', '\s*[+-]?([iI][nN][fF]|[iI][nN][fF][iI][nN][iI][tT][yY])\s*')
UNION ALL
SELECT page_id, pos, 'out_of_range' AS rule, 'mitigation_amount' AS column_name FROM e
WHERE (regexp_full_match(rec ->> 'mitigationAmount', '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*') AND TRY_CAST(trim(rec ->> 'mitigationAmount') AS DECIMAL(18,2)) IS NULL)
   OR regexp_full_match(rec ->> 'mitigationAmount', '\s*[+-]?([iI][nN][fF]|[iI][nN][fF][iI][nN][iI][tT][yY])\s*')
)
SELECT DISTINCT page_id, pos::INT AS pos, rule, column_name FROM breaches
