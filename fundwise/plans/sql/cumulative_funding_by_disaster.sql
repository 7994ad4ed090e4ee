WITH d AS (
  SELECT disaster_number, CAST(first_obligation_date AS DATE) AS obligation_day,
         count(*)::BIGINT AS day_projects, sum(project_amount)::DECIMAL(28,2) AS day_funding
  FROM project_base
  WHERE first_obligation_date IS NOT NULL AND project_amount IS NOT NULL
  GROUP BY 1, 2
)
SELECT disaster_number, obligation_day, day_projects, day_funding,
       sum(day_funding) OVER (PARTITION BY disaster_number ORDER BY obligation_day
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::DECIMAL(38,2) AS running_funding
FROM d
