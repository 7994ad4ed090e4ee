WITH s AS (
  SELECT (row_number() OVER (ORDER BY disaster_number, pw_number))::BIGINT AS project_id,
         disaster_number, state_abbreviation, declaration_date, project_amount,
         damage_category_descrip AS damage_category, project_size,
         project_amount > 100000 AS is_large_project,
         CASE WHEN project_amount < 10000 THEN 'Small' WHEN project_amount < 100000 THEN 'Medium' ELSE 'Large' END
           AS amount_category,
         TIMESTAMP '2027-01-01 00:00:00' AS last_updated
  FROM project_base WHERE project_amount IS NOT NULL
), c AS (
  SELECT *, CAST(declaration_date AS DATE) AS d,
         CAST(declaration_date AS DATE) BETWEEN DATE '2000-01-01' AND DATE '2028-12-31' AS in_calendar
  FROM s
)
SELECT project_id, disaster_number, state_abbreviation, declaration_date, project_amount, damage_category,
       project_size, is_large_project, amount_category, last_updated,
       CASE WHEN in_calendar THEN CAST(strftime(d, '%Y%m%d') AS INT) END AS date_key,
       CASE WHEN in_calendar THEN year(d)::INT END AS year,
       CASE WHEN in_calendar THEN quarter(d)::INT END AS quarter,
       CASE WHEN in_calendar THEN month(d)::INT END AS month,
       CASE WHEN in_calendar THEN rpad(strftime(d, '%B'), 9, ' ') END AS month_name,
       CASE WHEN in_calendar THEN dayofweek(d)::INT END AS day_of_week,
       CASE WHEN in_calendar THEN dayofweek(d) IN (0, 6) END AS is_weekend,
       CASE WHEN in_calendar THEN weekofyear(d)::INT END AS week_of_year
FROM c
