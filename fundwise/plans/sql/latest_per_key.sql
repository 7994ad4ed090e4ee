WITH p AS (
  SELECT page_id, any_value(body) AS body FROM pa_pages GROUP BY page_id
), r AS (
  SELECT page_id, CAST(json_extract(body, '$.PublicAssistanceFundedProjectsDetails') AS JSON[]) AS recs FROM p
), e AS (
  SELECT page_id, generate_subscripts(recs, 1) - 1 AS pos, unnest(recs) AS rec FROM r
), k AS (
  SELECT TRY_CAST(rec ->> 'disasterNumber' AS INT) AS disaster_number,
         substring(rec ->> 'pwNumber', 1, 50) AS pw_number, page_id, pos::INT AS pos
  FROM e
)
SELECT disaster_number, pw_number,
       arg_max(page_id, page_id * 1000000 + pos) AS page_id,
       arg_max(pos, page_id * 1000000 + pos)::INT AS pos,
       count(*)::BIGINT AS arrivals
FROM k GROUP BY 1, 2
