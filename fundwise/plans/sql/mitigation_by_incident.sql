SELECT incident_type, count(*)::BIGINT AS projects,
       count(*) FILTER (WHERE mitigation_amount > 0)::BIGINT AS with_mitigation,
       sum(mitigation_amount)::DECIMAL(28,2) AS mitigation,
       CASE WHEN sum(project_amount) <> 0 THEN sum(mitigation_amount)::DOUBLE / sum(project_amount)::DOUBLE END
         AS mitigation_share
FROM project_base GROUP BY incident_type
