SELECT (row_number() OVER (ORDER BY disaster_number, pw_number))::BIGINT AS project_id,
       disaster_number, state_abbreviation, declaration_date, project_amount,
       damage_category_descrip AS damage_category, project_size,
       project_amount > 100000 AS is_large_project,
       CASE WHEN project_amount < 10000 THEN 'Small' WHEN project_amount < 100000 THEN 'Medium' ELSE 'Large' END
         AS amount_category,
       TIMESTAMP '2027-01-01 00:00:00' AS last_updated
FROM project_base WHERE project_amount IS NOT NULL
