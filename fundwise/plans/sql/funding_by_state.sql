SELECT state_abbreviation,
       count(*)::BIGINT AS projects,
       count(DISTINCT disaster_number)::BIGINT AS disasters,
       sum(project_amount)::DECIMAL(28,2) AS total_funding,
       sum(federal_share_obligated)::DECIMAL(28,2) AS total_federal_share,
       sum(mitigation_amount)::DECIMAL(28,2) AS total_mitigation,
       count(*) FILTER (WHERE project_amount > 100000)::BIGINT AS large_projects
FROM project_base
GROUP BY state_abbreviation
