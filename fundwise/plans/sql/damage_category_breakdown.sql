WITH g AS (
  SELECT disaster_number, damage_category_code, count(*)::BIGINT AS projects,
         sum(project_amount)::DECIMAL(28,2) AS total_funding
  FROM project_base GROUP BY 1, 2
)
SELECT disaster_number, damage_category_code, projects, total_funding,
       CASE WHEN sum(total_funding) OVER (PARTITION BY disaster_number) <> 0
            THEN total_funding::DOUBLE / (sum(total_funding) OVER (PARTITION BY disaster_number))::DOUBLE END
         AS share_of_disaster
FROM g
