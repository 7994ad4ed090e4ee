SELECT state_abbreviation,
       count(*)::BIGINT AS funded_projects,
       count(*) FILTER (WHERE project_amount > 100000)::BIGINT AS large_projects,
       (count(*) FILTER (WHERE project_amount > 100000))::DOUBLE / count(*)::DOUBLE AS large_share,
       sum(project_amount) FILTER (WHERE project_amount > 100000)::DECIMAL(28,2) AS large_funding
FROM project_base
WHERE project_amount IS NOT NULL
GROUP BY state_abbreviation
