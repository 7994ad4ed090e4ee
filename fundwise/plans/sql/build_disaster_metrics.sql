WITH g AS (
  SELECT disaster_number, state_abbreviation,
         min(declaration_date) AS declaration_date,
         count(*)::INT AS total_projects,
         sum(project_amount)::DECIMAL(18,2) AS total_funding,
         CAST(sign(sum(project_amount)) * ((2 * abs(CAST(sum(project_amount) * 100 AS HUGEINT)) + count(project_amount))
              // (2 * nullif(count(project_amount), 0))) * 0.01 AS DECIMAL(18,2)) AS avg_project_amount,
         max(project_amount) AS max_project_amount,
         count(*) FILTER (WHERE project_size = 'Small')::INT AS small_projects,
         count(*) FILTER (WHERE project_size = 'Medium')::INT AS medium_projects,
         count(*) FILTER (WHERE project_size = 'Large')::INT AS large_projects
  FROM project_base GROUP BY 1, 2
)
SELECT (row_number() OVER (ORDER BY disaster_number, state_abbreviation NULLS LAST))::BIGINT AS fact_key,
       *, TIMESTAMP '2027-01-01 00:00:00' AS last_updated
FROM g
