SELECT state_abbreviation, county_code,
       count(*)::BIGINT AS projects,
       sum(project_amount)::DECIMAL(28,2) AS total_funding,
       count(DISTINCT county)::BIGINT AS county_names
FROM project_base
GROUP BY 1, 2
