SELECT year(first_obligation_date)::INT AS year, quarter(first_obligation_date)::INT AS quarter,
       count(*)::BIGINT AS projects, sum(total_obligated)::DECIMAL(28,2) AS obligated,
       sum(federal_share_obligated)::DECIMAL(28,2) AS federal_share
FROM project_base WHERE first_obligation_date IS NOT NULL GROUP BY 1, 2
