SELECT disaster_number, state_abbreviation,
       count(*) FILTER (WHERE project_amount < 0)::BIGINT AS deobligated_projects,
       sum(project_amount) FILTER (WHERE project_amount < 0)::DECIMAL(28,2) AS deobligated,
       sum(project_amount)::DECIMAL(28,2) AS net_funding
FROM project_base GROUP BY 1, 2
HAVING count(*) FILTER (WHERE project_amount < 0) > 0
