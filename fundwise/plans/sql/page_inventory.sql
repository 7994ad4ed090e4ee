WITH p AS (
  SELECT page_id, any_value(run_id) AS run_id, any_value(page_offset) AS page_offset,
         any_value(fetched_at) AS fetched_at, count(*)::BIGINT AS copies, any_value(body) AS body
  FROM pa_pages GROUP BY page_id
), a AS (
  SELECT *, coalesce(json_type(body, '$.PublicAssistanceFundedProjectsDetails') = 'ARRAY', false) AS has_array
  FROM p
)
SELECT page_id, run_id, page_offset, fetched_at, copies, has_array,
       CASE WHEN has_array THEN json_array_length(body, '$.PublicAssistanceFundedProjectsDetails') ELSE 0 END::INT
         AS records,
       (CASE WHEN has_array THEN json_array_length(body, '$.PublicAssistanceFundedProjectsDetails') ELSE 0 END) < 100
         AS is_last
FROM a
