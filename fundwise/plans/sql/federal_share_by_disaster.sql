WITH g AS (
  SELECT disaster_number, sum(total_obligated)::DECIMAL(28,2) AS total_obligated,
         sum(federal_share_obligated)::DECIMAL(28,2) AS federal_share,
         sum(mitigation_amount)::DECIMAL(28,2) AS mitigation
  FROM project_base GROUP BY 1
)
SELECT disaster_number, total_obligated, federal_share,
       CASE WHEN total_obligated <> 0 THEN federal_share::DOUBLE / total_obligated::DOUBLE END AS federal_ratio,
       mitigation
FROM g
