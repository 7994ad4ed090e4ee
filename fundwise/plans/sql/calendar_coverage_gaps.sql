WITH r AS (
  SELECT declaration_date,
         CASE WHEN declaration_date IS NULL THEN 'null_date'
              WHEN CAST(declaration_date AS DATE) < DATE '2000-01-01' THEN 'before_calendar'
              WHEN CAST(declaration_date AS DATE) > DATE '2028-12-31' THEN 'after_calendar' END AS reason
  FROM project_base
)
SELECT reason, count(*)::BIGINT AS projects, min(declaration_date) AS earliest, max(declaration_date) AS latest
FROM r WHERE reason IS NOT NULL GROUP BY reason
