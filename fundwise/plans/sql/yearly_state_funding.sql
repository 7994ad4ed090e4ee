WITH y AS (
  SELECT state_abbreviation, year(first_obligation_date)::INT AS year,
         sum(project_amount)::DECIMAL(28,2) AS funding
  FROM project_base
  WHERE first_obligation_date IS NOT NULL AND project_amount IS NOT NULL
  GROUP BY 1, 2
)
SELECT a.state_abbreviation, a.year, a.funding, b.funding AS prior_funding,
       (a.funding - b.funding)::DECIMAL(29,2) AS change
FROM y a LEFT JOIN y b
  ON a.state_abbreviation IS NOT DISTINCT FROM b.state_abbreviation AND b.year = a.year - 1
