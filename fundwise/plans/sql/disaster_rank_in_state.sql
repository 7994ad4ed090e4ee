WITH t AS (
  SELECT state_abbreviation, disaster_number, coalesce(sum(project_amount), 0)::DECIMAL(28,2) AS total_funding
  FROM project_base WHERE state_abbreviation IS NOT NULL GROUP BY 1, 2
)
SELECT state_abbreviation, disaster_number, total_funding,
       (rank() OVER (PARTITION BY state_abbreviation ORDER BY total_funding DESC))::INT AS funding_rank
FROM t
