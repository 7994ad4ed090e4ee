WITH p AS (
  SELECT page_id, any_value(run_id) AS run_id, any_value(page_offset) AS page_offset, any_value(body) AS body
  FROM pa_pages GROUP BY page_id
), n AS (
  SELECT *, coalesce(json_array_length(body, '$.PublicAssistanceFundedProjectsDetails'), 0) AS records FROM p
), per_run AS (
  SELECT run_id, count(*)::BIGINT AS pages, sum(records)::BIGINT AS records, max(page_offset) AS max_offset,
         arg_max(records, page_offset) < 100 AS complete
  FROM n GROUP BY run_id
), e AS (
  SELECT run_id, unnest(CAST(json_extract(body, '$.PublicAssistanceFundedProjectsDetails') AS JSON[])) AS rec FROM p
), keys AS (
  SELECT run_id, count(DISTINCT (TRY_CAST(rec ->> 'disasterNumber' AS INT), substring(rec ->> 'pwNumber', 1, 50)))::BIGINT
           AS distinct_keys
  FROM e GROUP BY run_id
)
SELECT l.run_id, l.status, l.started_at, coalesce(pr.pages, 0)::BIGINT AS pages,
       coalesce(pr.records, 0)::BIGINT AS records, coalesce(k.distinct_keys, 0)::BIGINT AS distinct_keys,
       pr.max_offset, pr.complete
FROM run_log l LEFT JOIN per_run pr ON pr.run_id = l.run_id LEFT JOIN keys k ON k.run_id = l.run_id
