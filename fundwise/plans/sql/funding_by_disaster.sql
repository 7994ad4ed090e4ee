WITH types AS (
  SELECT disaster_number, incident_type,
         row_number() OVER (PARTITION BY disaster_number ORDER BY count(*) DESC, incident_type) AS rn
  FROM project_base WHERE incident_type IS NOT NULL
  GROUP BY disaster_number, incident_type
)
SELECT p.disaster_number,
       min(p.declaration_date) AS declaration_date,
       any_value(t.incident_type) AS incident_type,
       count(DISTINCT p.state_abbreviation)::BIGINT AS states,
       count(*)::BIGINT AS projects,
       sum(p.project_amount)::DECIMAL(28,2) AS total_funding,
       max(p.project_amount)::DECIMAL(18,2) AS max_project_amount
FROM project_base p LEFT JOIN types t ON t.disaster_number = p.disaster_number AND t.rn = 1
GROUP BY p.disaster_number
