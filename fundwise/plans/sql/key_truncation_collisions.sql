WITH p AS (
  SELECT page_id, any_value(body) AS body FROM pa_pages GROUP BY page_id
), r AS (
  SELECT page_id, CAST(json_extract(body, '$.PublicAssistanceFundedProjectsDetails') AS JSON[]) AS recs FROM p
), e AS (
  SELECT page_id, unnest(recs) AS rec FROM r
), k AS (
  SELECT TRY_CAST(rec ->> 'disasterNumber' AS INT) AS disaster_number, rec ->> 'pwNumber' AS raw_pw
  FROM e
)
SELECT disaster_number, substring(raw_pw, 1, 50) AS pw_number,
       count(DISTINCT raw_pw)::BIGINT AS raw_values, count(*)::BIGINT AS records
FROM k GROUP BY 1, 2
HAVING count(DISTINCT raw_pw) >= 2
