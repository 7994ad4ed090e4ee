SELECT dayofweek(declaration_date)::INT AS day_of_week,
       rpad(strftime(declaration_date, '%A'), 9, ' ') AS day_name,
       dayofweek(declaration_date) IN (0, 6) AS is_weekend,
       count(*)::BIGINT AS projects,
       sum(project_amount)::DECIMAL(28,2) AS total_funding
FROM project_base
WHERE declaration_date IS NOT NULL
GROUP BY 1, 2, 3
