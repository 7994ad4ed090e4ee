SELECT 'fact_disaster_metrics' AS table_name,
       (SELECT count(*) FROM (SELECT DISTINCT disaster_number, state_abbreviation FROM project_base))::BIGINT AS row_count
UNION ALL
SELECT 'fact_project_samples', (SELECT count(*) FROM project_base WHERE project_amount IS NOT NULL)::BIGINT
