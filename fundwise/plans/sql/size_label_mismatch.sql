WITH b AS (
  SELECT disaster_number, pw_number, project_size, project_amount,
         CASE WHEN project_amount < 10000 THEN 'Small' WHEN project_amount < 100000 THEN 'Medium' ELSE 'Large' END
           AS amount_category
  FROM project_base WHERE project_amount IS NOT NULL
)
SELECT * FROM b WHERE project_size IS DISTINCT FROM amount_category
