WITH g AS (
  SELECT incident_type, year(declaration_date)::INT AS year,
         count(DISTINCT disaster_number)::BIGINT AS disasters, count(*)::BIGINT AS projects,
         sum(project_amount)::DECIMAL(28,2) AS total_funding
  FROM project_base GROUP BY 1, 2
)
SELECT incident_type, year, disasters, projects, total_funding,
       CAST(sign(total_funding) * ((2 * abs(CAST(total_funding * 100 AS HUGEINT)) + disasters)
            // (2 * nullif(disasters, 0))) * 0.01 AS DECIMAL(28,2)) AS avg_funding_per_disaster
FROM g
