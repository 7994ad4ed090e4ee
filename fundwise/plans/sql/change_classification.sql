WITH p AS (
  SELECT page_id, any_value(body) AS body FROM pa_pages GROUP BY page_id
), r AS (
  SELECT page_id, CAST(json_extract(body, '$.PublicAssistanceFundedProjectsDetails') AS JSON[]) AS recs FROM p
), e AS (
  SELECT page_id, unnest(recs) AS rec FROM r
), k AS (
  SELECT TRY_CAST(rec ->> 'disasterNumber' AS INT) AS disaster_number,
         substring(rec ->> 'pwNumber', 1, 50) AS pw_number, page_id
  FROM e
), g AS (
  SELECT disaster_number, pw_number, count(*)::BIGINT AS arrivals, min(page_id) AS first_page_id,
         max(page_id) AS last_page_id
  FROM k GROUP BY 1, 2
)
SELECT g.disaster_number, g.pw_number,
       CASE WHEN EXISTS (SELECT 1 FROM project_base b WHERE b.disaster_number = g.disaster_number
                                                    AND b.pw_number = g.pw_number)
            THEN 'update' ELSE 'insert' END AS change,
       arrivals, first_page_id, last_page_id
FROM g
