SELECT project_status, project_process_step, count(*)::BIGINT AS projects,
       sum(project_amount)::DECIMAL(28,2) AS total_funding, count(DISTINCT disaster_number)::BIGINT AS disasters
FROM project_base GROUP BY 1, 2
