WITH p AS (
  SELECT page_id, any_value(body) AS body FROM pa_pages GROUP BY page_id
), r AS (
  SELECT page_id, CAST(json_extract(body, '$.PublicAssistanceFundedProjectsDetails') AS JSON[]) AS recs FROM p
), e AS (
  SELECT page_id, generate_subscripts(recs, 1) - 1 AS pos, unnest(recs) AS rec FROM r
), k AS (
  SELECT page_id, pos,
         TRY_CAST(rec ->> 'disasterNumber' AS INT) AS disaster_number,
         substring(rec ->> 'pwNumber', 1, 50) AS pw_number,
         rec ->> 'projectAmount' AS amount_text,
         bool_or(json_exists(rec, '$.projectAmount')) OVER (PARTITION BY page_id) AS page_has_amount,
         CASE WHEN rec ->> 'projectStatus' IN ('NaT', 'nan', 'None', '') THEN NULL
              ELSE substring(rec ->> 'projectStatus', 1, 50) END AS project_status
  FROM e
), c AS (
  SELECT *,
         CASE WHEN page_has_amount THEN coalesce(
                CASE WHEN regexp_full_match(amount_text, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
                     THEN TRY_CAST(trim(amount_text) AS DECIMAL(18,2)) END, 0.00::DECIMAL(18,2)) END AS project_amount
  FROM k
)
SELECT disaster_number, pw_number, count(*)::BIGINT AS arrivals,
       (count(DISTINCT project_amount) + max(CASE WHEN project_amount IS NULL THEN 1 ELSE 0 END))::BIGINT
         AS distinct_amounts,
       (count(DISTINCT project_status) + max(CASE WHEN project_status IS NULL THEN 1 ELSE 0 END))::BIGINT
         AS distinct_statuses,
       (count(DISTINCT project_amount) + max(CASE WHEN project_amount IS NULL THEN 1 ELSE 0 END)) > 1
         OR (count(DISTINCT project_status) + max(CASE WHEN project_status IS NULL THEN 1 ELSE 0 END)) > 1
         AS conflicting
FROM c GROUP BY 1, 2
HAVING count(*) >= 2
