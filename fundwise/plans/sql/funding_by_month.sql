SELECT year(declaration_date)::INT AS year,
       month(declaration_date)::INT AS month,
       rpad(strftime(declaration_date, '%B'), 9, ' ') AS month_name,
       count(*)::BIGINT AS projects,
       sum(project_amount)::DECIMAL(28,2) AS total_funding,
       count(DISTINCT disaster_number)::BIGINT AS disasters
FROM project_base
GROUP BY 1, 2, 3
