SELECT state_abbreviation,
       CASE WHEN project_amount < 10000 THEN 'Small' WHEN project_amount < 100000 THEN 'Medium' ELSE 'Large' END
         AS amount_category,
       count(*)::BIGINT AS projects, sum(project_amount)::DECIMAL(28,2) AS total_funding
FROM project_base WHERE project_amount IS NOT NULL GROUP BY 1, 2
