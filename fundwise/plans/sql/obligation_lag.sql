WITH l AS (
  SELECT disaster_number,
         date_diff('day', CAST(declaration_date AS DATE), CAST(first_obligation_date AS DATE)) AS lag
  FROM project_base
  WHERE declaration_date IS NOT NULL AND first_obligation_date IS NOT NULL
)
SELECT disaster_number, count(*)::BIGINT AS projects, min(lag)::INT AS min_lag_days, max(lag)::INT AS max_lag_days,
       avg(lag)::DOUBLE AS avg_lag_days, count(*) FILTER (WHERE lag > 365)::BIGINT AS over_year
FROM l GROUP BY disaster_number
