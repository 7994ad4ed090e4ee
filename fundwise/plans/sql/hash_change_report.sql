WITH p AS (
  SELECT page_id, any_value(body) AS body FROM pa_pages GROUP BY page_id
), r AS (
  SELECT page_id, CAST(json_extract(body, '$.PublicAssistanceFundedProjectsDetails') AS JSON[]) AS recs FROM p
), e AS (
  SELECT page_id, generate_subscripts(recs, 1) - 1 AS pos, unnest(recs) AS rec FROM r
), k AS (
  SELECT TRY_CAST(rec ->> 'disasterNumber' AS INT) AS disaster_number,
         substring(rec ->> 'pwNumber', 1, 50) AS pw_number,
         CASE WHEN rec ->> 'hash' IN ('NaT', 'nan', 'None', '') THEN NULL ELSE rec ->> 'hash' END AS hash,
         page_id * 1000000 + pos AS arrival
  FROM e
), last AS (
  SELECT disaster_number, pw_number, arg_max(hash, arrival) AS incoming_hash FROM k GROUP BY 1, 2
)
SELECT b.disaster_number, b.pw_number, b.hash_value AS stored_hash, l.incoming_hash,
       b.hash_value IS DISTINCT FROM l.incoming_hash AS changed
FROM project_base b JOIN last l ON l.disaster_number = b.disaster_number AND l.pw_number = b.pw_number
