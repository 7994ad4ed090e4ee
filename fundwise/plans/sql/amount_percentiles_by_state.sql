WITH r AS (
  SELECT state_abbreviation, project_amount,
         row_number() OVER (PARTITION BY state_abbreviation ORDER BY project_amount) AS pos,
         count(*) OVER (PARTITION BY state_abbreviation) AS n
  FROM project_base WHERE project_amount IS NOT NULL
)
SELECT state_abbreviation, max(n)::BIGINT AS funded_projects,
       max(project_amount) FILTER (WHERE pos = greatest(1, ceil(0.5 * n)))::DECIMAL(18,2) AS p50,
       max(project_amount) FILTER (WHERE pos = greatest(1, ceil(0.9 * n)))::DECIMAL(18,2) AS p90
FROM r GROUP BY state_abbreviation
