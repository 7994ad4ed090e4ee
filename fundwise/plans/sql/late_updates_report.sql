WITH p AS (
  SELECT page_id, any_value(body) AS body FROM pa_pages GROUP BY page_id
), r AS (
  SELECT page_id, CAST(json_extract(body, '$.PublicAssistanceFundedProjectsDetails') AS JSON[]) AS recs FROM p
), e AS (
  SELECT page_id, generate_subscripts(recs, 1) - 1 AS pos, unnest(recs) AS rec FROM r
), k AS (
  SELECT page_id, pos::INT AS pos,
         TRY_CAST(rec ->> 'disasterNumber' AS INT) AS disaster_number,
         substring(rec ->> 'pwNumber', 1, 50) AS pw_number,
         rec ->> 'lastRefresh' AS refresh_text
  FROM e
), t AS (
  SELECT *,
    CASE
      WHEN NOT regexp_full_match(coalesce(refresh_text, ''),
             '\d{4}-\d{2}-\d{2}(T\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-](0\d|1[0-8])(:?[0-5]\d)?)?)?') THEN NULL
      WHEN regexp_full_match(refresh_text, '.*T.*(Z|[+-]\d{2}(:?\d{2})?)')
        THEN timezone('UTC', TRY_CAST(refresh_text AS TIMESTAMPTZ))
      ELSE TRY_CAST(refresh_text AS TIMESTAMP)
    END AS incoming_refresh
  FROM k
)
SELECT t.page_id, t.pos, t.disaster_number, t.pw_number, t.incoming_refresh, b.last_refresh AS stored_refresh
FROM t JOIN project_base b ON b.disaster_number = t.disaster_number AND b.pw_number = t.pw_number
WHERE t.incoming_refresh < b.last_refresh
